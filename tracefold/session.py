"""Session helpers.

Jobs that write scratch data (checkpoints, run folders) place their files
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster. Without that setting they use a folder of the SQL
warehouse, which every executor can read and write as well.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "tracefold", memory: str = "8g") -> SparkSession:
    """A local session with settings suited to small runs and tests."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    Read from the session; when it is unset, ``spark.checkpoint.dir`` from the
    configuration is applied, or else a folder below the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            current = join_path(spark.conf.get("spark.sql.warehouse.dir"), "_work")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the shared work folder."""
    base = shared_dir(spark)
    return join_path(base, f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def local_path(path: str) -> str | None:
    """Filesystem path for ``file:`` URIs and plain paths, else None."""
    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return p
    if "://" in path:
        return None
    return os.path.abspath(path)
