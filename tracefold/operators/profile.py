"""Distribution profiles of the eleven profiled header fields.

Every statistic comes from the decoded frequency table, one row per
(trace, field, value), so each distribution is summarized without touching
packet rows again. Percentiles are exact nearest-rank values taken from a
running count ordered by value inside each (trace, field) window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.operators import stats as S
from tracefold.operators.frequency import NUMERIC, decoded_counts, raw_token_counts, value_frequencies
from tracefold.schema import PERCENTILES, PROFILED_FIELDS


def token_value_counts(packets: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """(trace_id, field, value, cnt): tokens of equal decoded value merged."""
    raw, fs = raw_token_counts(packets, fields)
    dec = decoded_counts(raw, fs)
    return (dec.where((F.col("kind") == NUMERIC) & F.col("num").isNotNull())
            .select("trace_id", fs.name().alias("field"), F.col("num").alias("value"),
                    F.col("cnt").cast("long").alias("cnt")))


def field_summary_rows(packets: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """Per (trace_id, field): the generic distribution summary of the decoded values."""
    w, fs = value_frequencies(packets, fields)
    return S.field_summaries(w, fs).select("trace_id", fs.name().alias("field"), "*").drop("fid", "day")


def field_profile(packets: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """Seven-statistic profile per (trace_id, field); every statistic NULL when n = 0."""
    pct = ", ".join(f"p{p}" for p in PERCENTILES)
    return field_summary_rows(packets, fields).selectExpr(
        "trace_id", "field", "n",
        "vmin AS min_value", "vmax AS max_value", "vsum / n AS avg_value",
        "var AS var_value", "sqrt(var) AS stdev_value",
        f"CASE WHEN n > 0 THEN array({pct}) END AS percentiles", "entropy",
    )


def field_moments(packets: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    return field_profile(packets, fields).select(
        "trace_id", "field", "n", "min_value", "max_value", "avg_value", "var_value", "stdev_value")


def field_percentiles(packets: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """One row per (trace_id, field, pct); value NULL when the field has no kept token."""
    pairs = ", ".join(f"{p}, p{p}" for p in PERCENTILES)
    return field_summary_rows(packets, fields).selectExpr(
        "trace_id", "field", f"stack({len(PERCENTILES)}, {pairs}) AS (pct, value)").selectExpr(
        "trace_id", "field", "CAST(pct AS INT) AS pct", "CAST(value AS DOUBLE) AS value")


def field_entropy(packets: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    return field_summary_rows(packets, fields).selectExpr(
        "trace_id", "field", "k AS distinct_values", "entropy")


# ---------------------------------------------------------------- reference SQL

_VALUES = f"""t AS ({R.tokens_of('packets', PROFILED_FIELDS)}),
d AS (SELECT trace_id, field, {R.num('field', 'token')} AS v FROM t),
g AS (SELECT trace_id, field FROM (SELECT DISTINCT trace_id FROM packets)
      CROSS JOIN {R.values_list('field', PROFILED_FIELDS)})"""

TOKEN_VALUE_COUNTS_SQL = f"""
WITH {_VALUES}
SELECT trace_id, field, v AS value, count(*) AS cnt FROM d WHERE v IS NOT NULL GROUP BY ALL
"""

FIELD_MOMENTS_SQL = f"""
WITH {_VALUES},
m AS (SELECT trace_id, field, count(v) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value,
        var_pop(v) AS var_value, stddev_pop(v) AS stdev_value FROM d GROUP BY ALL)
SELECT g.trace_id, g.field, CAST(coalesce(n, 0) AS BIGINT) AS n, min_value, max_value, avg_value, var_value, stdev_value
FROM g LEFT JOIN m USING (trace_id, field)
"""

_PCTS = ", ".join(f"({p})" for p in PERCENTILES)

FIELD_PERCENTILES_SQL = f"""
WITH {_VALUES},
c AS (SELECT trace_id, field, v, count(*) AS c FROM d WHERE v IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY trace_id, field ORDER BY v) AS cum,
             sum(c) OVER (PARTITION BY trace_id, field) AS n FROM c),
p AS (SELECT w.trace_id, w.field, q.pct, min(w.v) AS value
      FROM w CROSS JOIN (VALUES {_PCTS}) AS q(pct) WHERE 100 * w.cum >= q.pct * w.n GROUP BY ALL)
SELECT g.trace_id, g.field, CAST(q.pct AS INTEGER) AS pct, p.value
FROM g CROSS JOIN (VALUES {_PCTS}) AS q(pct)
LEFT JOIN p ON g.trace_id = p.trace_id AND g.field = p.field AND q.pct = p.pct
"""

FIELD_ENTROPY_SQL = f"""
WITH {_VALUES},
c AS (SELECT trace_id, field, v, count(*) AS c FROM d WHERE v IS NOT NULL GROUP BY ALL),
n AS (SELECT trace_id, field, sum(c) AS n, count(*) AS k FROM c GROUP BY ALL),
e AS (SELECT c.trace_id, c.field, sum(c.c / n.n * log2(n.n / c.c)) AS h
      FROM c JOIN n USING (trace_id, field) GROUP BY ALL)
SELECT g.trace_id, g.field, CAST(coalesce(n.k, 0) AS BIGINT) AS distinct_values,
  CASE WHEN n.k = 1 THEN 0.0 WHEN n.k > 1 THEN e.h / log2(n.k) END AS entropy
FROM g LEFT JOIN n USING (trace_id, field) LEFT JOIN e USING (trace_id, field)
"""

FIELD_PROFILE_SQL = f"""
WITH m AS ({FIELD_MOMENTS_SQL}),
p AS (SELECT trace_id, field, list(value ORDER BY pct) AS percentiles, count(value) AS k
      FROM ({FIELD_PERCENTILES_SQL}) GROUP BY ALL),
e AS ({FIELD_ENTROPY_SQL})
SELECT m.*, CASE WHEN p.k > 0 THEN p.percentiles END AS percentiles, e.entropy
FROM m JOIN p USING (trace_id, field) JOIN e USING (trace_id, field)
"""
