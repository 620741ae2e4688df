"""Readers for the project's tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
The packet store may also be a directory partitioned by ``trace_day`` and
``trace_id``; it is always read with the fixed 25-column schema, so partition
values stay strings and filters on them prune directories.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.schema import PACKET_SCHEMA

TABLES = (
    "packets", "capture_lines", "capture_files", "run_ledger", "anomaly_labels", "protocol_codes",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_packets(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Packet rows with the fixed schema: trace_id, trace_day, then the 23 export cells.

    ``partitions`` deals the rows of a store written as a few large row groups to
    more tasks, by their position in the file.
    """
    df = spark.read.schema(PACKET_SCHEMA).parquet(path)
    if partitions:
        df = df.repartition(partitions, F.col("_metadata.row_index"))
    return df.select(*PACKET_SCHEMA.fieldNames())


def packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_packets(spark, table_path(folder, "packets"))


def scan_day_range(packets_df: DataFrame, first_day: str = "20190311", last_day: str = "20190317") -> DataFrame:
    """Stored packets of an inclusive day range (string comparison).

    On a store partitioned by trace_day the predicate prunes directories; on a
    flat Parquet file it becomes a pushed row-group filter.
    """
    day = F.col("trace_day")
    return packets_df.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
