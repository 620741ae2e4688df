"""Views of the run ledger: current status, failure causes and backfill order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.operators.ranking import global_position


def ledger_latest_status(ledger: DataFrame) -> DataFrame:
    """Per (trace_id, stage): the latest status ('ok' wins ties), attempts and failures."""
    latest = F.max(F.struct(
        F.col("logged_at").alias("at"),
        (F.col("status") == "ok").alias("is_ok"),
        F.col("status").alias("status"),
        F.col("detail").alias("detail"),
    ))
    out = ledger.groupBy("trace_id", "stage").agg(
        latest.alias("l"),
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count(F.when(F.col("status") == "failed", 1)).cast("long").alias("failures"),
    )
    return out.select("trace_id", "stage", F.col("l.status").alias("status"), "attempts", "failures",
                      F.col("l.at").alias("last_logged_at"), F.col("l.detail").alias("detail"))


def error_class(detail) -> "F.Column":
    """Longest leading run of ASCII letters, digits, '.' and '_'; 'unknown' when empty."""
    prefix = F.regexp_extract(F.col(detail) if isinstance(detail, str) else detail, r"^[A-Za-z0-9._]*", 0)
    return F.when(F.coalesce(prefix, F.lit("")) == "", F.lit("unknown")).otherwise(prefix)


def failure_causes(ledger: DataFrame) -> DataFrame:
    """Failed runs by stage and error class, with how many traces still fail."""
    current = ledger_latest_status(ledger).select("trace_id", "stage", F.col("status").alias("current"))
    failed = ledger.where(F.col("status") == "failed").withColumn("error_class", error_class("detail"))
    joined = failed.join(current, ["trace_id", "stage"], "left")
    return joined.groupBy("stage", "error_class").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_distinct("trace_id").cast("long").alias("traces"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.count_distinct(F.when(F.col("current") == "failed", F.col("trace_id"))).cast("long").alias("still_failing"),
    )


def finished_traces(ledger: DataFrame, stage: str) -> DataFrame:
    """Distinct trace ids with an ok ledger row for ``stage``."""
    return ledger.where((F.col("stage") == stage) & (F.col("status") == "ok")).select("trace_id").distinct()


def pending_feature_traces(packets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored traces without a successful feature run, numbered in backfill order."""
    stored = packets.groupBy("trace_id").agg(
        F.min("trace_day").alias("trace_day"), F.count(F.lit(1)).cast("long").alias("rows"))
    pending = stored.join(finished_traces(ledger, "features"), "trace_id", "left_anti")
    last_fail = (ledger.where((F.col("stage") == "features") & (F.col("status") == "failed"))
                 .groupBy("trace_id").agg(F.max("logged_at").alias("last_failure")))
    out = pending.join(last_fail, "trace_id", "left")
    return global_position(out, "trace_id").select("trace_id", "trace_day", "rows", "last_failure", "position")


# ---------------------------------------------------------------- reference SQL

_LATEST = """SELECT *, row_number() OVER (PARTITION BY trace_id, stage
    ORDER BY logged_at DESC, (status = 'ok') DESC, status DESC, detail DESC NULLS LAST) AS rk FROM run_ledger"""

LEDGER_LATEST_STATUS_SQL = f"""
WITH r AS ({_LATEST}),
c AS (SELECT trace_id, stage, count(*) AS attempts, count(CASE WHEN status = 'failed' THEN 1 END) AS failures
      FROM run_ledger GROUP BY trace_id, stage)
SELECT r.trace_id, r.stage, r.status, c.attempts, c.failures, r.logged_at AS last_logged_at, r.detail
FROM r JOIN c USING (trace_id, stage) WHERE rk = 1
"""

FAILURE_CAUSES_SQL = f"""
WITH cur AS (SELECT trace_id, stage, status AS current FROM ({_LATEST}) WHERE rk = 1),
f AS (SELECT *, CASE WHEN coalesce(regexp_extract(detail, '^[A-Za-z0-9._]*', 0), '') = '' THEN 'unknown'
                     ELSE regexp_extract(detail, '^[A-Za-z0-9._]*', 0) END AS error_class
      FROM run_ledger WHERE status = 'failed')
SELECT stage, error_class, count(*) AS failures, count(DISTINCT trace_id) AS traces,
  min(logged_at) AS first_at, max(logged_at) AS last_at,
  count(DISTINCT CASE WHEN current = 'failed' THEN trace_id END) AS still_failing
FROM f LEFT JOIN cur USING (trace_id, stage) GROUP BY stage, error_class
"""

PENDING_FEATURE_TRACES_SQL = """
WITH s AS (SELECT trace_id, min(trace_day) AS trace_day, count(*) AS rows FROM packets GROUP BY trace_id),
u AS (SELECT * FROM s WHERE trace_id NOT IN
        (SELECT trace_id FROM run_ledger WHERE stage = 'features' AND status = 'ok')),
lf AS (SELECT trace_id, max(logged_at) AS last_failure FROM run_ledger
       WHERE stage = 'features' AND status = 'failed' GROUP BY trace_id)
SELECT u.trace_id, trace_day, rows, last_failure, CAST(row_number() OVER (ORDER BY u.trace_id) AS INTEGER) AS position
FROM u LEFT JOIN lf USING (trace_id)
"""
