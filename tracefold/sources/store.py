"""The packet store, the feature store and the run ledger on shared storage.

Both stores are Parquet directories partitioned by ``trace_day`` and
``trace_id``. Writes use dynamic partition overwrite: a job replaces exactly
the trace partitions it writes, and Spark commits them only when the whole job
succeeds, so a stopped job leaves no half-written trace behind and running it
again replaces rather than duplicates. The ledger is an append-only Parquet
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.features import conform_features
from tracefold.schema import FEATURE_SCHEMA, LEDGER_SCHEMA, PACKET_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> bool:
    """Create a directory (and parents); True when it was created now."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    return bool(fs.mkdirs(p))


# Packets of a trace that one task sorts and writes, about.
PIECE_ROWS = 500_000


def overwrite_partitions(df: DataFrame, path: str, *keys: str, small: bool = False, piece: str | None = None) -> None:
    """Write ``df`` partitioned by ``keys``, replacing exactly the partitions it has rows of.

    ``small`` is for summaries, where opening a file per partition takes longer than writing its rows.
    ``piece`` names a column that is not stored and tells which rows of a large partition may go to
    different writers.
    """
    if small:
        # A fixed number of writers: merged by size, thousands of small files would be left to a single task.
        spread = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    else:
        # Rebalance by the partition keys: adaptive execution splits a hot trace
        # over several writers and merges small traces, so files stay near the
        # advisory partition size instead of one file per task and trace.
        spread = df.hint("rebalance", *keys, piece).drop(piece) if piece else df.hint("rebalance", *keys)
    (spread.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .parquet(path))


def write_packets(df: DataFrame, path: str) -> None:
    """Store packet rows, replacing the stored rows of every trace present in ``df``."""
    overwrite_partitions(in_pieces(df.select(*PACKET_SCHEMA.fieldNames())), path, "trace_day", "trace_id", piece="piece")


def in_pieces(packets: DataFrame) -> DataFrame:
    """Packets with a ``piece`` number that splits each trace of more than ``PIECE_ROWS`` rows.

    Adaptive execution never splits what one task has read of a trace, and that
    can be as much as a whole input split.
    """
    keys = ["trace_day", "trace_id"]
    large = packets.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).alias("pieces")).where("pieces > 1")
    piece = F.when(F.col("pieces").isNotNull(), F.pmod(F.xxhash64(*packets.columns), F.col("pieces")))
    return packets.join(F.broadcast(large), keys, "left").select(*packets.columns, piece.alias("piece"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Packet rows of a store; an empty frame when the store does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PACKET_SCHEMA)
    return spark.read.schema(PACKET_SCHEMA).parquet(path).select(*PACKET_SCHEMA.fieldNames())


def stored_files(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """(keys..., modified_at) of every partition of a store, from its listing; no file is opened."""
    partitions = ", ".join(f"{k} string" for k in keys)
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{partitions}, modified_at timestamp")
    files = spark.read.format("binaryFile").schema(
        f"path string, modificationTime timestamp, length long, content binary, {partitions}").load(path)
    return files.groupBy(*keys).agg(F.max("modificationTime").alias("modified_at"))


def stored_traces(spark: SparkSession, path: str) -> DataFrame:
    """(trace_day, trace_id, modified_at) of every trace in a packet store, from its listing."""
    return stored_files(spark, path, "trace_day", "trace_id")


def write_features(df: DataFrame, path: str) -> None:
    """Store feature rows, replacing any earlier row of the same trace."""
    overwrite_partitions(conform_features(df), path, "trace_day", "trace_id", small=True)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_SCHEMA.fieldNames())


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_SCHEMA.fieldNames())


def append_ledger(rows: DataFrame, path: str) -> None:
    """Append ledger rows: run_id, trace_id, stage, status, detail, logged_at."""
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])
    out.write.mode("append").parquet(path)


def ledger_rows(statuses: DataFrame, run_id: str, stage: str) -> DataFrame:
    """Ledger rows for (trace_id, status[, detail]) rows of one run and stage."""
    detail = F.col("detail") if "detail" in statuses.columns else F.lit(None).cast("string")
    return statuses.select(
        F.lit(run_id).alias("run_id"), "trace_id", F.lit(stage).alias("stage"), "status",
        detail.alias("detail"), F.current_timestamp().alias("logged_at"))
