"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.session import join_path, new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files every executor can read, so a lost
    executor costs the tasks it ran and not the steps before them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_by_id(rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` over rows whose first column is an id, which the result has first as well.

    ``schema`` describes the other columns of the result. The id travels as text:
    beside a null id pandas would turn the others into floats and round large ones.
    """
    key = rows.columns[0]
    return (rows.withColumn(key, F.col(key).cast("long").cast("string")).mapInPandas(run, f"{key} string, {schema}")
            .withColumn(key, F.col(key).cast("long")))


class Numbers(dict):
    """Numbers keys from 0 on, in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n
