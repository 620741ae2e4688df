"""Numbering rows in a global order without gathering them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Trace ids begin with the capture day, so a prefix holds the traces of one day.
PREFIX = 8


def global_position(df: DataFrame, key: str, out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based rank of each row by the text column ``key`` (unique keys).

    Rows are numbered within the first characters of their key and shifted by
    the number of rows with smaller ones. Only one count per prefix passes
    through a single task, and nothing depends on how rows are partitioned.
    """
    prefix = F.substring(key, 1, PREFIX)
    sizes = df.groupBy(prefix.alias("_prefix")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_prefix", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_prefix").orderBy(key))
    numbered = df.withColumn("_prefix", prefix).withColumn("_local", local).join(offsets, "_prefix")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_prefix", "_local", "_offset")
