"""Feature extraction: store the feature row of every unfinished trace.

A trace is finished once the ledger holds a features/ok row for it. The run
plan (unfinished traces, numbered in trace order) is written first; batches of
traces are then reduced with the fused feature plan, reading only their own
store partitions, written with dynamic partition overwrite and logged. A
restart with the same state folder reuses the plan and redoes only batches
it has not logged, and a rewritten trace replaces its earlier row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.features import trace_features
from tracefold.operators.ledger import finished_traces
from tracefold.operators.ranking import global_position
from tracefold.plans.batches import run_batches
from tracefold.session import join_path
from tracefold.sources import store

STAGE = "features"


@dataclass(frozen=True)
class ExtractPaths:
    store: str      # packet store
    features: str   # feature store, partitioned by trace_day and trace_id
    ledger: str     # append-only run ledger
    state: str      # this run's own folder


def unfinished_traces(traces: DataFrame, ledger: DataFrame) -> DataFrame:
    """(trace_id, trace_day): stored traces without a features/ok ledger row."""
    stored = traces.groupBy("trace_id").agg(F.min("trace_day").alias("trace_day"))
    return stored.join(finished_traces(ledger, STAGE), "trace_id", "left_anti")


def plan_extract(spark: SparkSession, paths: ExtractPaths) -> DataFrame:
    plan_path = join_path(paths.state, "plan")
    if not store.path_exists(spark, join_path(plan_path, "_SUCCESS")):
        todo = unfinished_traces(store.stored_traces(spark, paths.store), store.read_ledger(spark, paths.ledger))
        global_position(todo, "trace_id").select("trace_id", "trace_day", "position").write.mode(
            "overwrite").parquet(plan_path)
    return spark.read.parquet(plan_path)


def run_extract(spark: SparkSession, paths: ExtractPaths, run_id: str, *,
                batch_size: int = 1000, max_batches: int | None = None) -> DataFrame:
    """Compute, store and log features; returns (trace_id, trace_day, status, position)."""
    plan = plan_extract(spark, paths)
    led = store.read_ledger(spark, paths.ledger)
    done = led.where((F.col("run_id") == run_id) & (F.col("stage") == STAGE) & (F.col("status") == "ok"))
    todo = plan.join(done.select("trace_id").distinct(), "trace_id", "left_anti")
    # Listed once for all batches: a store has a folder per trace, so listing it costs more the longer the run.
    packets = store.read_store(spark, paths.store)

    def work(part: DataFrame) -> None:
        # At most one batch of ids; as literals they prune the store's partitions before it is read.
        ids = [r["trace_id"] for r in part.select("trace_id").collect()]
        store.write_features(trace_features(packets.where(F.col("trace_id").isin(ids))), paths.features)
        log(part.select("trace_id", F.lit("ok").alias("status")))

    def log(statuses: DataFrame) -> None:
        store.append_ledger(store.ledger_rows(statuses, run_id, STAGE), paths.ledger)

    run_batches(todo, work, lambda part, detail: log(
        part.select("trace_id", F.lit("failed").alias("status"), F.lit(detail).alias("detail"))), batch_size, max_batches)
    status = (store.read_ledger(spark, paths.ledger)
              .where((F.col("run_id") == run_id) & (F.col("stage") == STAGE))
              .groupBy("trace_id").agg(F.max(F.struct((F.col("status") == "ok").alias("o"), "status"))["status"]
                                       .alias("status")))
    return plan.join(status, "trace_id", "left").select(
        "trace_id", "trace_day", F.coalesce(F.col("status"), F.lit("pending")).alias("status"), "position")


def extract_progress(spark: SparkSession, paths: ExtractPaths) -> DataFrame:
    """Per planned trace: feature rows stored and whether a features/ok row is logged."""
    plan = spark.read.parquet(join_path(paths.state, "plan")).select("trace_id")
    rows = store.read_features(spark, paths.features).groupBy("trace_id").agg(
        F.count(F.lit(1)).cast("long").alias("feature_rows"))
    ok = finished_traces(store.read_ledger(spark, paths.ledger), STAGE).withColumn("done", F.lit(True))
    return plan.join(rows, "trace_id", "left").join(ok, "trace_id", "left").select(
        "trace_id", F.coalesce(F.col("feature_rows"), F.lit(0)).cast("long").alias("feature_rows"),
        F.coalesce(F.col("done"), F.lit(False)).alias("done"))
