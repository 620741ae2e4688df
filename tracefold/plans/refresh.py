"""Bringing traces up to date whose captures were exported again.

A nightly run skips captures that are already stored. This job looks for just
those: landed captures with well-formed lines whose trace is in the store. It
replaces the packets of each and computes its feature row anew, whatever the
ledger says about earlier runs, since that row describes packets that are gone.
A trace counts as refreshed once its features are logged under this run, so a run
that stops between the two steps repeats both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.features import trace_features
from tracefold.operators.ranking import global_position
from tracefold.plans import extract, ingest
from tracefold.plans.batches import run_batches
from tracefold.plans.extract import ExtractPaths
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.landing import landed_captures, parsed_packets


def reexported_captures(listing: DataFrame, lines: DataFrame, traces: DataFrame) -> DataFrame:
    """(trace_id, trace_day) of landed captures that are stored already and whose lines are all well formed."""
    stored = landed_captures(listing).select("trace_id", "trace_day").join(
        traces.select("trace_id"), "trace_id", "left_semi")
    again = lines.join(stored.select(F.col("trace_id").alias("file_name")), "file_name", "left_semi")
    return ingest.capture_verdicts(stored, again).where("status = 'ok'").select("trace_id", "trace_day")


def refresh_reexports(spark: SparkSession, listing: DataFrame, lines: DataFrame, paths: ExtractPaths, run_id: str, *,
                      batch_size: int = 1000, max_batches: int | None = None) -> DataFrame:
    """Replace packets and features of re-exported traces; (trace_id, rows, feature_rows, vol, num_pkts) afterwards."""
    plan_path = join_path(paths.state, "plan")
    if not store.path_exists(spark, join_path(plan_path, "_SUCCESS")):
        again = reexported_captures(listing, lines, store.stored_traces(spark, paths.store))
        global_position(again, "trace_id").write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    done = store.read_ledger(spark, paths.ledger).where(
        (F.col("run_id") == run_id) & (F.col("stage") == extract.STAGE) & (F.col("status") == "ok"))

    def log(statuses: DataFrame, stage: str) -> None:
        store.append_ledger(store.ledger_rows(statuses, run_id, stage), paths.ledger)

    def work(part: DataFrame) -> None:
        names = [r["trace_id"] for r in part.select("trace_id").collect()]
        finished = part.select("trace_id", F.lit("ok").alias("status"))
        store.write_packets(parsed_packets(lines.where(F.col("file_name").isin(names))), paths.store)
        log(finished, ingest.STAGE)
        store.write_features(trace_features(store.read_store(spark, paths.store).where(F.col("trace_id").isin(names))),
                             paths.features)
        log(finished, extract.STAGE)

    run_batches(plan.join(done.select("trace_id"), "trace_id", "left_anti"), work, lambda part, detail: log(
        part.select("trace_id", F.lit("failed").alias("status"), F.lit(detail).alias("detail")), extract.STAGE),
        batch_size, max_batches)
    rows = store.read_store(spark, paths.store).join(plan.select("trace_id"), "trace_id", "left_semi").groupBy(
        "trace_id").agg(F.count(F.lit(1)).alias("rows"))
    features = store.read_features(spark, paths.features).join(plan.select("trace_id"), "trace_id", "left_semi").groupBy(
        "trace_id").agg(F.count(F.lit(1)).alias("feature_rows"), F.max("vol").alias("vol"),
                        F.max("num_pkts").cast("long").alias("num_pkts"))
    return plan.select("trace_id").join(rows, "trace_id").join(features, "trace_id", "left").select(
        "trace_id", "rows", F.coalesce("feature_rows", F.lit(0)).cast("long").alias("feature_rows"), "vol", "num_pkts")
