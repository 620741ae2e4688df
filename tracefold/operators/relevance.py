"""Which traffic features set attacked traces apart from quiet ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.operators.features import TRACE_FEATURES_SQL, trace_features
from tracefold.operators.models import ATTACK_LABELS, ATTACK_TAXONOMIES, HELD_OUT_FROM, trace_labels
from tracefold.schema import FEATURE_FIELDS, PERCENTILES

# Every feature with its elements: percentiles have 13, numbered from 1, all others one with number 0.
ELEMENTS = [(f.name, i) for f in FEATURE_FIELDS
            for i in (range(1, len(PERCENTILES) + 1) if f.name.startswith("percentiles_") else (0,))]


def feature_relevance(packets: DataFrame, labels: DataFrame, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """(held_out, feature, element, attacked, quiet, auc) for earlier and for held-out capture days.

    ``auc`` is the share of pairs of an attacked and a quiet trace in which the
    attacked one has the larger value, equal values counting half. It comes from
    running counts over the distinct values, not from the pairs.
    """
    values = F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(i).alias("element"),
                 (F.get(name, i - 1) if i else F.col(name)).cast("double").alias("value")) for name, i in ELEMENTS]))
    traces = trace_features(packets).join(trace_labels(labels), "trace_id", "left").withColumns({
        "held_out": F.col("trace_day") >= held_out_from, "attack": F.coalesce("label", F.lit(0)).cast("long")})
    key = ["held_out", "feature", "element"]
    counts = traces.select("held_out", "attack", values).where("value IS NOT NULL").groupBy(*key, "value").agg(
        F.sum("attack").alias("attacked"), F.sum(1 - F.col("attack")).alias("quiet"))
    smaller = F.coalesce(F.sum("quiet").over(
        Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = (counts.withColumn("won", F.col("attacked") * (smaller + F.col("quiet") / 2)).groupBy(*key)
            .agg(F.sum("attacked").alias("attacked"), F.sum("quiet").alias("quiet"), F.sum("won").alias("won")))
    every = packets.sparkSession.createDataFrame(
        [(held_out, name, i) for held_out in (False, True) for name, i in ELEMENTS], "held_out boolean, feature string, element int")
    pairs = F.col("attacked") * F.col("quiet")
    return every.join(sums, key, "left").fillna(0, ["attacked", "quiet"]).select(
        *key, "attacked", "quiet", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


# ---------------------------------------------------------------- reference SQL

def _texts(names: tuple[str, ...]) -> str:
    return ", ".join(f"'{n}'" for n in names)


_VALUES = ", ".join(f"{{'feature': '{name}', 'element': {i}, 'v': CAST({f'{name}[{i}]' if i else name} AS DOUBLE)}}"
                    for name, i in ELEMENTS)

FEATURE_RELEVANCE_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, trace_day >= '{HELD_OUT_FROM}' AS held_out, trace_id IN (SELECT trace_id FROM anomaly_labels
    WHERE label IN ({_texts(ATTACK_LABELS)}) AND taxonomy IN ({_texts(ATTACK_TAXONOMIES)})) AS attacked FROM ({TRACE_FEATURES_SQL})),
e AS MATERIALIZED (SELECT held_out, attacked, unnest([{_VALUES}], recursive := true) FROM f),
k AS (SELECT h.held_out, feature, element FROM (VALUES (false), (true)) h(held_out), (SELECT DISTINCT feature, element FROM e)),
n AS (SELECT held_out, feature, element, count(CASE WHEN attacked THEN v END) AS attacked, count(CASE WHEN NOT attacked THEN v END) AS quiet
  FROM e GROUP BY ALL),
p AS (SELECT a.held_out, a.feature, a.element, avg(CASE WHEN a.v > q.v THEN 1 WHEN a.v = q.v THEN 0.5 ELSE 0 END) AS auc
  FROM e a JOIN e q USING (held_out, feature, element) WHERE a.attacked AND NOT q.attacked AND a.v IS NOT NULL AND q.v IS NOT NULL GROUP BY ALL)
SELECT held_out, feature, element, coalesce(attacked, 0) AS attacked, coalesce(quiet, 0) AS quiet, auc
FROM k LEFT JOIN n USING (held_out, feature, element) LEFT JOIN p USING (held_out, feature, element)
"""
