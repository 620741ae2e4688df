"""Summaries kept beside the packet store, so that periods are combined without reading packets again.

Value frequencies are kept per trace, sketches of contacts per capture day. An
update looks at the times of the stored files and recounts only what has no
summary yet or has newer packets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.periods import daily_contacts, trace_frequencies
from tracefold.operators.ranking import global_position
from tracefold.plans.batches import run_batches
from tracefold.session import new_run_dir
from tracefold.sources import store

FREQUENCIES = "trace_day string, trace_id string, field string, value double, cnt long"
CONTACTS = "trace_day string, source long, contacts binary"


def stale_traces(spark: SparkSession, packet_store: str, summaries: str) -> DataFrame:
    """(trace_id, trace_day) of stored traces without a summary as new as their packets."""
    counted = store.stored_traces(spark, summaries).withColumnRenamed("modified_at", "counted_at")
    return store.stored_traces(spark, packet_store).join(counted, ["trace_id", "trace_day"], "left").where(
        "counted_at IS NULL OR counted_at <= modified_at").select("trace_id", "trace_day")


def update_frequencies(spark: SparkSession, packet_store: str, summaries: str, batch_size: int = 1000) -> DataFrame:
    """Count the values of new and replaced traces; returns the stored frequencies of all."""
    plan = new_run_dir(spark, "stale-traces")
    global_position(stale_traces(spark, packet_store, summaries), "trace_id").write.parquet(plan)
    # Listed once for all batches, as in feature extraction.
    packets = store.read_store(spark, packet_store)

    def count(part: DataFrame) -> None:
        names = [r["trace_id"] for r in part.select("trace_id").collect()]
        store.overwrite_partitions(trace_frequencies(packets.where(F.col("trace_id").isin(names))), summaries,
                                   "trace_day", "trace_id", small=True)

    def failed(part: DataFrame, detail: str) -> None:
        raise RuntimeError(f"values of a trace were not counted: {detail}")

    run_batches(spark.read.parquet(plan), count, failed, batch_size)
    return spark.read.schema(FREQUENCIES).parquet(summaries)


def update_contacts(spark: SparkSession, packet_store: str, summaries: str) -> DataFrame:
    """Sketch the contacts of capture days with new packets; returns the stored sketches of all days."""
    packets = store.stored_traces(spark, packet_store).groupBy("trace_day").agg(F.max("modified_at").alias("modified_at"))
    counted = store.stored_files(spark, summaries, "trace_day").withColumnRenamed("modified_at", "counted_at")
    stale = packets.join(counted, "trace_day", "left").where("counted_at IS NULL OR counted_at <= modified_at")
    # One name per capture day; as literals they prune the store's partitions.
    days = [r["trace_day"] for r in stale.select("trace_day").collect()]
    if days:
        store.overwrite_partitions(daily_contacts(store.read_store(spark, packet_store).where(F.col("trace_day").isin(days))),
                                   summaries, "trace_day")
    if not store.path_exists(spark, summaries):
        return spark.createDataFrame([], CONTACTS)
    return spark.read.schema(CONTACTS).parquet(summaries)
