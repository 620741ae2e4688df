"""Ingest: load landed captures into the packet store and log one status each.

A run first decides its work and writes that decision (the run plan) to its
state folder: every pending capture with its verdict and line count. Then it
writes the packets of accepted captures in batches and appends a ledger row
per capture after each batch. Started again with the same state folder, a run
reuses its plan, skips captures it already logged, and rewrites the others;
dynamic partition overwrite makes that rewrite replace whatever a stopped
attempt left, so no capture ends up stored twice or in part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.ranking import global_position
from tracefold.plans.batches import run_batches
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.landing import file_line_stats, landed_captures, parsed_packets

STAGE = "ingest"


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingest run reads and writes."""

    store: str    # packet store, partitioned by trace_day and trace_id
    ledger: str   # append-only run ledger
    state: str    # this run's own folder: plan and progress


def capture_verdicts(captures: DataFrame, lines: DataFrame) -> DataFrame:
    """(trace_id, trace_day, status, lines, detail) of captures: 'ok' when all their lines are well formed."""
    stats = file_line_stats(lines).withColumnRenamed("file_name", "trace_id")
    caps = captures.select("trace_id", "trace_day").join(stats, "trace_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    ok = (n > 0) & (F.coalesce(F.col("bad_lines"), F.lit(0)) == 0)
    detail = (F.when(n == 0, F.lit("EmptyCapture: no lines"))
              .when(~ok, F.concat(F.lit("MalformedLines: "), F.col("bad_lines").cast("string"),
                                  F.lit(" lines without 23 tab-separated cells"))))
    return caps.select("trace_id", "trace_day", F.when(ok, "ok").otherwise("failed").alias("status"),
                       n.alias("lines"), detail.alias("detail"))


def plan_ingest(spark: SparkSession, listing: DataFrame, lines: DataFrame, paths: IngestPaths,
                *, pending_only: bool = True) -> DataFrame:
    """The run plan: reuse the one written by an earlier attempt, else decide and write it."""
    plan_path = join_path(paths.state, "plan")
    if not store.path_exists(spark, join_path(plan_path, "_SUCCESS")):
        verdicts = capture_verdicts(landed_captures(listing), lines)
        if pending_only:
            stored = store.stored_traces(spark, paths.store)
            verdicts = verdicts.join(stored.select("trace_id"), "trace_id", "left_anti")
        global_position(verdicts, "trace_id").write.mode("overwrite").parquet(plan_path)
    return spark.read.parquet(plan_path)


def run_ingest(spark: SparkSession, listing: DataFrame, lines: DataFrame, paths: IngestPaths,
               run_id: str, *, batch_size: int = 1000, max_batches: int | None = None,
               pending_only: bool = True) -> DataFrame:
    """Load every pending landed capture; returns (trace_id, trace_day, status, lines).

    ``max_batches`` stops the run early (for time-boxed runs); calling again
    with the same ``paths.state`` and ``run_id`` resumes it.
    """
    plan = plan_ingest(spark, listing, lines, paths, pending_only=pending_only)
    logged = store.read_ledger(spark, paths.ledger).where((F.col("run_id") == run_id) & (F.col("stage") == STAGE))
    # A capture that was accepted but could not be stored is tried again.
    done = logged.join(plan.select("trace_id", F.col("status").alias("verdict")), "trace_id").where(
        F.col("status") == F.col("verdict")).select("trace_id").distinct()

    def log(part: DataFrame) -> None:
        store.append_ledger(store.ledger_rows(part, run_id, STAGE), paths.ledger)

    def work(part: DataFrame) -> None:
        # At most one batch of names; as literals they keep files and row groups of other captures closed.
        accepted = [r["trace_id"] for r in part.where(F.col("status") == "ok").select("trace_id").collect()]
        if accepted:
            store.write_packets(parsed_packets(lines.where(F.col("file_name").isin(accepted))), paths.store)
        log(part)

    run_batches(plan.join(done, "trace_id", "left_anti"), work, lambda part, detail: log(
        part.withColumn("status", F.lit("failed")).withColumn("detail", F.lit(detail))), batch_size, max_batches)
    stored = (store.read_ledger(spark, paths.ledger).where((F.col("run_id") == run_id) & (F.col("stage") == STAGE))
              .groupBy("trace_id").agg(F.bool_or(F.col("status") == "ok").alias("stored")))
    status = F.when(F.col("stored") | F.col("stored").isNull(), F.col("status")).otherwise("failed")
    return plan.join(stored, "trace_id", "left").select("trace_id", "trace_day", status.alias("status"), "lines")


def ingested_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """(trace_id, trace_day, rows) of this run's accepted captures as now stored."""
    plan = spark.read.parquet(join_path(paths.state, "plan")).where(F.col("status") == "ok")
    counts = store.read_store(spark, paths.store).join(plan.select("trace_id"), "trace_id", "left_semi") \
        .groupBy("trace_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return plan.select("trace_id", "trace_day").join(counts, "trace_id", "left").select(
        "trace_id", "trace_day", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def upsert_packets(spark: SparkSession, listing: DataFrame, lines: DataFrame, paths: IngestPaths,
                   run_id: str) -> DataFrame:
    """Insert new traces and replace re-exported ones; (trace_id, rows, source) afterwards."""
    run_ingest(spark, listing, lines, paths, run_id, pending_only=False)
    accepted = (spark.read.parquet(join_path(paths.state, "plan")).where(F.col("status") == "ok")
                .select("trace_id", F.lit("landing").alias("source")))
    counts = store.read_store(spark, paths.store).groupBy("trace_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.join(accepted, "trace_id", "left").select(
        "trace_id", "rows", F.coalesce(F.col("source"), F.lit("store")).alias("source"))


def quarantine_lines(spark: SparkSession, lines: DataFrame, side_table: str) -> DataFrame:
    """Write every line that is not a 23-cell record to a side table and return it."""
    from tracefold.sources.landing import quarantine_bad_lines

    quarantine_bad_lines(lines).write.mode("overwrite").parquet(side_table)
    return spark.read.parquet(side_table)


def validate_landing(spark: SparkSession, listing: DataFrame, lines: DataFrame, side_table: str) -> DataFrame:
    """Quarantine bad lines, then return the verdict of every landed capture."""
    from tracefold.sources.landing import validate_traces

    quarantine_lines(spark, lines, side_table)
    return validate_traces(listing, lines)
