"""The nightly chain: ingest, provision day locations, extract features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.plans.extract import ExtractPaths, run_extract
from tracefold.plans.ingest import IngestPaths, run_ingest
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.landing import landed_captures


def feature_days(listing: DataFrame, packets: DataFrame) -> DataFrame:
    """(trace_day, traces, stored) for every day key in the store or the landing listing."""
    stored = packets.select("trace_day", "trace_id", F.lit(1).alias("s"))
    landed = landed_captures(listing).select("trace_day", "trace_id", F.lit(0).alias("s"))
    both = stored.unionByName(landed).groupBy("trace_day", "trace_id").agg(F.max("s").alias("s"))
    return both.groupBy("trace_day").agg(
        F.count(F.lit(1)).cast("long").alias("traces"),
        F.sum("s").cast("long").alias("stored"),
    )


def provision_feature_days(spark: SparkSession, listing: DataFrame, packets: DataFrame,
                           features_path: str) -> DataFrame:
    """Create the feature location of every day that lacks one; existing ones are untouched."""
    days = feature_days(listing, packets)
    # One row per calendar day: the day list is metadata, not data.
    for (day,) in days.select("trace_day").collect():
        store.make_dirs(spark, join_path(features_path, f"trace_day={day}"))
    return days


def nightly_run(spark: SparkSession, listing: DataFrame, lines: DataFrame, run_id: str, *,
                store_path: str, features_path: str, ledger_path: str, state: str) -> DataFrame:
    """(trace_id, stage, status) for every capture ingested and every trace extracted."""
    ingest = run_ingest(spark, listing, lines, IngestPaths(store_path, ledger_path, join_path(state, "ingest")),
                        run_id)
    provision_feature_days(spark, listing, store.read_store(spark, store_path), features_path)
    extract = run_extract(spark, ExtractPaths(store_path, features_path, ledger_path, join_path(state, "features")),
                          run_id)
    return (ingest.select("trace_id", F.lit("ingest").alias("stage"), "status")
            .unionByName(extract.select("trace_id", F.lit("features").alias("stage"), "status")))
