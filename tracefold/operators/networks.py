"""Networks that send much traffic even though no single host in them does."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import ipv4_value
from tracefold.functions.tokens import split_cell

PREFIXES = (32, 24, 16, 8)


def heavy_source_networks(packets: DataFrame, share: float = 0.01) -> DataFrame:
    """(trace_day, network, prefix_len, tokens, own_tokens) of heavy networks, from single hosts to /8 networks.

    A network is heavy when it sends ``share`` of a day's source tokens beyond
    those of heavy networks inside it. Tokens are counted per address first; each
    longer step works on the sums of the one before.
    """
    tokens = packets.select("trace_day", F.explode(split_cell("ip_src")).alias("token")).groupBy("trace_day", "token").agg(
        F.count(F.lit(1)).alias("tokens"))
    level = (tokens.select("trace_day", ipv4_value("token").alias("network"), "tokens").where("network IS NOT NULL")
             .groupBy("trace_day", "network").agg(F.sum("tokens").alias("tokens")))
    total = level.groupBy("trace_day").agg(F.sum("tokens").alias("total"))
    level = level.join(total, "trace_day").withColumn("own_tokens", F.col("tokens"))
    heavy = F.col("own_tokens") >= F.col("total") * F.lit(share)
    found = []
    for prefix in PREFIXES:
        if prefix < 32:
            size = 1 << (32 - prefix)
            level = level.groupBy("trace_day", "total", (F.col("network") - F.col("network") % size).alias("network")).agg(
                F.sum("tokens").alias("tokens"), F.sum(F.when(heavy, 0).otherwise(F.col("own_tokens"))).alias("own_tokens"))
        found.append(level.where(heavy).select("trace_day", "network", F.lit(prefix).alias("prefix_len"), "tokens", "own_tokens"))
    return reduce(DataFrame.unionAll, found)


# ---------------------------------------------------------------- reference SQL

def _wider(name: str, of: str, prefix: int) -> str:
    size = 1 << (32 - prefix)
    return f"""{name} AS (SELECT trace_day, network - network % {size} AS network, {prefix} AS prefix_len, total,
  sum(tokens) AS tokens, sum(CASE WHEN own >= 0.01 * total THEN 0 ELSE own END) AS own FROM {of} GROUP BY ALL)"""


HEAVY_SOURCE_NETWORKS_SQL = f"""
WITH t AS (SELECT trace_day, unnest(string_split(ip_src, ',')) AS token FROM packets),
c AS (SELECT trace_day, {R.ipv4('token')} AS network, count(*) AS tokens FROM t GROUP BY ALL HAVING network IS NOT NULL),
a AS (SELECT trace_day, network, 32 AS prefix_len, sum(tokens) OVER (PARTITION BY trace_day) AS total, tokens, tokens AS own FROM c),
{_wider('b', 'a', 24)}, {_wider('d', 'b', 16)}, {_wider('e', 'd', 8)}
SELECT trace_day, network, prefix_len, CAST(tokens AS BIGINT) AS tokens, CAST(own AS BIGINT) AS own_tokens
FROM (SELECT * FROM a UNION ALL BY NAME SELECT * FROM b UNION ALL BY NAME SELECT * FROM d UNION ALL BY NAME SELECT * FROM e)
WHERE own >= 0.01 * total
"""
