"""Per-distribution summaries over a windowed frequency table.

The aggregates are written as SQL text over the columns of
:func:`tracefold.operators.frequency.with_distribution_windows` (``kind``,
``num``, ``key``, ``cnt`` and the window columns). They do not depend on the
field, so one aggregation summarizes any number of fields, and every buffer
is a fixed-width number, so Spark runs it as a code-generated hash
aggregation.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tracefold.schema import PERCENTILES

_NUM = "(kind = 0 AND num IS NOT NULL)"
_TXT = "(kind = 1 AND key IS NOT NULL)"
_ADR = "(kind = 2 AND num IS NOT NULL)"

# Generic per-distribution aggregates, as SQL so a plan is built in few calls.
_SUMMARY_SQL = [
    f"CAST(coalesce(sum(CASE WHEN {_NUM} THEN cnt END), 0) AS BIGINT) AS n",
    f"CAST(count(CASE WHEN {_NUM} THEN 1 END) AS BIGINT) AS k",
    f"min(CASE WHEN {_NUM} THEN num END) AS vmin",
    f"max(CASE WHEN {_NUM} THEN num END) AS vmax",
    f"sum(CASE WHEN {_NUM} THEN cnt * num END) AS vsum",
    f"sum(CASE WHEN {_NUM} THEN cnt * (num - wmean) * (num - wmean) END)"
    f" / sum(CASE WHEN {_NUM} THEN cnt END) AS var",
    f"CASE count(CASE WHEN {_NUM} THEN 1 END) WHEN 0 THEN NULL WHEN 1 THEN 0.0D ELSE"
    f" sum(CASE WHEN {_NUM} THEN -(cnt / wn) * log2(cnt / wn) END)"
    f" / log2(count(CASE WHEN {_NUM} THEN 1 END)) END AS entropy",
    f"max(CASE WHEN {_NUM} THEN wmax END) AS mode_cnt",
    f"max(CASE WHEN {_NUM} AND cnt = wmax THEN num END) AS mode_value",
    # Address mode: one exact key orders by count, then by address (below 2^32).
    f"max(CASE WHEN {_ADR} THEN CAST(cnt AS DECIMAL(38, 0)) * 4294967296 + CAST(num AS DECIMAL(38, 0)) END) AS akey",
    f"CAST(coalesce(sum(CASE WHEN {_TXT} THEN cnt END), 0) AS BIGINT) AS text_n",
    f"CAST(coalesce(sum(CASE WHEN {_TXT} AND key != '' THEN cnt END), 0) AS BIGINT) AS text_n_nonempty",
    f"CAST(count(CASE WHEN {_TXT} THEN 1 END) AS BIGINT) AS text_k",
    f"CAST(coalesce(sum(CASE WHEN {_TXT} AND key = '4' THEN cnt END), 0) AS BIGINT) AS text_4",
    f"CAST(coalesce(sum(CASE WHEN {_TXT} AND key = '6' THEN cnt END), 0) AS BIGINT) AS text_6",
] + [
    f"CAST(coalesce(sum(CASE WHEN {_NUM} AND num = {v} THEN cnt END), 0) AS BIGINT) AS eq_{v}"
    for v in (1, 6, 17, 47)
] + [
    f"min(CASE WHEN {_NUM} AND cum * 100 >= wn * {p} THEN num END) AS p{p}" for p in PERCENTILES
]


def field_summaries(w, fs, by=("trace_id",)):
    """One row per (by..., field) with every statistic any feature needs.

    The aggregates are generic: they do not depend on the field, so each
    frequency row feeds about thirty aggregate buffers however many fields
    are summarized. Every buffer is a fixed-width number, so Spark runs this
    as a code-generated hash aggregation. Percentiles come out as 13 scalar
    columns ``p<pct>``. Text keys of the day pseudo-field stay a grouping
    key (``day``) so the stored day needs no string aggregate here.
    """
    day_code = fs.code("__day") if "__day" in fs.names else -1
    day = f"CASE WHEN fid = {day_code} THEN key END AS day"
    out = w.selectExpr("*", day).groupBy(*by, "fid", "day").agg(*[F.expr(e) for e in _SUMMARY_SQL])
    return out.selectExpr(
        *by, "fid", "day", *[c for c in _BASE_COLUMNS],
        "CAST(mode_value AS DOUBLE) AS mode_value", "mode_cnt",
        "CAST(akey % 4294967296 AS BIGINT) AS addr_value",
        "CAST(floor(akey / 4294967296) AS BIGINT) AS addr_cnt",
        *[f"p{p}" for p in PERCENTILES],
    )


_BASE_COLUMNS = ("n", "k", "vmin", "vmax", "vsum", "var", "entropy", "text_n", "text_n_nonempty",
                 "text_k", "text_4", "text_6", "eq_1", "eq_6", "eq_17", "eq_47")


SUMMARY_COLUMNS = (
    "n", "k", "vmin", "vmax", "vsum", "var", "entropy", "mode_value", "mode_cnt", "addr_value",
    "addr_cnt", "text_n", "text_n_nonempty", "text_k", "text_4", "text_6",
    "eq_1", "eq_6", "eq_17", "eq_47", *[f"p{p}" for p in PERCENTILES],
)
