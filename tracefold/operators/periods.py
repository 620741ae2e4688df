"""Reports over days and weeks, combined from stored summaries instead of packets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions.decode import ipv4_value
from tracefold.operators import stats as S
from tracefold.operators.frequency import NUMERIC, FieldSet, decoded_counts, raw_token_counts, with_distribution_windows
from tracefold.operators.profile import FIELD_ENTROPY_SQL, FIELD_PROFILE_SQL
from tracefold.schema import PERCENTILES, PROFILED_FIELDS


def calendar_day(day: str | Column = "trace_day") -> Column:
    """The date of a ``yyyyMMdd`` day key, NULL when there is no such date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.when(day.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(day, F.lit("yyyyMMdd")).cast("date"))


def trace_frequencies(packets: DataFrame) -> DataFrame:
    """(trace_day, trace_id, field, value, cnt) of the profiled fields.

    Every trace has a row for each field, with a NULL value where nothing can be
    decoded, so it shows up in each period.
    """
    by = ("trace_day", "trace_id")
    raw, fields = raw_token_counts(packets, PROFILED_FIELDS, by, keep_null_cells=True)
    return decoded_counts(raw, fields, by).select(*by, fields.name().alias("field"), F.col("num").alias("value"), "cnt")


def period_profiles(frequencies: DataFrame) -> DataFrame:
    """Field statistics of every capture day and calendar week, from stored value frequencies alone."""
    fields = FieldSet(tuple(PROFILED_FIELDS))
    monday = F.date_format(F.date_trunc("week", calendar_day()), "yyyyMMdd")
    periods = F.inline(F.filter(F.array(
        F.struct(F.lit("day").alias("period"), F.col("trace_day").alias("start_day")),
        F.struct(F.lit("week").alias("period"), monday.alias("start_day"))), lambda p: p["start_day"].isNotNull()))
    by = ("period", "start_day")
    days = frequencies.groupBy("trace_day", "field", "value").agg(F.sum("cnt").alias("cnt"))
    fid = (F.array_position(F.array(*[F.lit(f) for f in fields.names]), F.col("field")) - 1).cast("tinyint")
    counts = days.select(periods, fid.alias("fid"), F.col("value").alias("num"), "cnt").groupBy(*by, "fid", "num").agg(
        F.sum("cnt").alias("cnt"))
    none = F.lit(None).cast("string")
    windows = with_distribution_windows(counts.select(
        *by, "fid", F.lit(NUMERIC).cast("tinyint").alias("kind"), none.alias("pkey"), none.alias("key"), "num", "cnt"), by)
    traces = frequencies.select("trace_day", "trace_id").distinct().select("trace_id", periods).groupBy(*by).agg(
        F.count_distinct("trace_id").alias("traces"))
    percentiles = ", ".join(f"p{p}" for p in PERCENTILES)
    profiles = S.field_summaries(windows, fields, by).select("*", fields.name().alias("field"))
    return profiles.join(traces, list(by)).selectExpr(
        *by, "field", "traces", "n", "k AS distinct_values", "vmin AS min_value", "vmax AS max_value", "vsum / n AS avg_value",
        "var AS var_value", f"CASE WHEN n > 0 THEN array({percentiles}) END AS percentiles", "entropy")


def daily_contacts(packets: DataFrame) -> DataFrame:
    """(trace_day, source, contacts): a mergeable sketch of the destinations of each source on each capture day."""
    single = ~F.col("ip_src").contains(",") & ~F.col("ip_dst").contains(",")
    pairs = packets.where(single).select("trace_day", "ip_src", "ip_dst").distinct().select(
        "trace_day", ipv4_value("ip_src").alias("source"), ipv4_value("ip_dst").alias("dst")).where("source != dst")
    return pairs.groupBy("trace_day", "source").agg(F.hll_sketch_agg("dst", 12).alias("contacts"))


def rolling_contact_counts(contacts: DataFrame, days: DataFrame, window_days: int = 7) -> DataFrame:
    """(trace_day, source, active_days, contacts_est): distinct destinations in the days ending with each of ``days``.

    Only stored sketches are merged. A source appears on every day whose window
    holds a contact of it, even if it was silent that day.
    """
    ends = days.select("trace_day", calendar_day().alias("last")).where("last IS NOT NULL").distinct()
    first = calendar_day()
    reach = F.explode(F.sequence(first, F.date_add(first, window_days - 1)))
    return (contacts.where(first.isNotNull()).select("source", "contacts", reach.alias("last")).join(ends, "last")
            .groupBy("trace_day", "source").agg(F.count(F.lit(1)).cast("int").alias("active_days"),
                                                F.hll_sketch_estimate(F.hll_union_agg("contacts")).alias("contacts_est")))


# ---------------------------------------------------------------- reference SQL

_CELLS = ", ".join(PROFILED_FIELDS)

# Each period stands in for a trace in the statement of field profiles.
PERIOD_PROFILES_SQL = f"""
WITH dated AS (SELECT *, CASE WHEN regexp_full_match(trace_day, '[0-9]{{8}}') THEN try_strptime(trace_day, '%Y%m%d') END AS date FROM packets),
spans AS (SELECT trace_id AS member, 'day' AS period, trace_day AS start_day, {_CELLS} FROM dated
  UNION ALL SELECT trace_id, 'week', strftime(date_trunc('week', date), '%Y%m%d'), {_CELLS} FROM dated WHERE date IS NOT NULL),
packets AS (SELECT period || start_day AS trace_id, {_CELLS} FROM spans),
traces AS (SELECT period, start_day, count(DISTINCT member) AS traces FROM spans GROUP BY ALL)
SELECT period, start_day, p.field, traces, n, e.distinct_values, min_value, max_value, avg_value, var_value, percentiles, p.entropy
FROM traces JOIN ({FIELD_PROFILE_SQL}) p ON p.trace_id = period || start_day
JOIN ({FIELD_ENTROPY_SQL}) e ON e.trace_id = p.trace_id AND e.field = p.field
"""
