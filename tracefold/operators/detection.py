"""Attack indicators: scan sources, flood victims and statistical outliers.

Only frames whose ``ip_proto`` cell is exactly ``6`` are read for the TCP
indicators; that predicate is pushed into the Parquet scan. Rows are grouped
on their raw (address, port, flags) cells before any decoding, so a flood of
identical frames collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import decimal_value, hex_word, is_syn, is_syn_ack, trim_ws
from tracefold.operators import features
from tracefold.operators.features import per_field


def _tcp_rows(packets: DataFrame, *cells: str) -> DataFrame:
    tcp = packets.where(F.col("ip_proto") == "6")
    return tcp.groupBy("trace_id", *cells).agg(F.count(F.lit(1)).alias("cnt"))


def port_scan_sources(packets: DataFrame, min_ports: int = 50) -> DataFrame:
    """Sources sending connection attempts to more than ``min_ports`` distinct ports in a trace."""
    combos = _tcp_rows(packets, "ip_src", "ip_dst", "tcp_dstport", "tcp_flags")
    syn = combos.where(F.coalesce(is_syn(hex_word("tcp_flags")), F.lit(False)))
    dec = syn.select(
        "trace_id", trim_ws("ip_src").alias("src"), trim_ws("ip_dst").alias("dst"),
        decimal_value("tcp_dstport").alias("port"), "cnt",
    )
    out = dec.groupBy("trace_id", "src").agg(
        F.count_distinct("port").cast("long").alias("ports"),
        F.sum("cnt").cast("long").alias("syns"),
        F.count_distinct("dst").cast("long").alias("targets"),
    )
    return out.where(F.col("ports") > min_ports).where(F.col("src").isNotNull())


def syn_flood_targets(packets: DataFrame, min_syns: int = 100) -> DataFrame:
    """Destinations with at least ``min_syns`` attempts and fewer than one answer in ten."""
    combos = _tcp_rows(packets, "ip_src", "ip_dst", "tcp_flags")
    word = hex_word("tcp_flags")
    src, dst = trim_ws("ip_src"), trim_ws("ip_dst")
    roles = F.array(
        F.struct(dst.alias("addr"), F.lit(1).alias("role"), src.alias("peer")),
        F.struct(src.alias("addr"), F.lit(2).alias("role"), F.lit(None).cast("string").alias("peer")),
    )
    flagged = combos.select("trace_id", "cnt", F.coalesce(is_syn(word), F.lit(False)).alias("syn"),
                            F.coalesce(is_syn_ack(word), F.lit(False)).alias("synack"), F.inline(roles))
    flagged = flagged.where(((F.col("role") == 1) & F.col("syn")) | ((F.col("role") == 2) & F.col("synack")))
    flagged = flagged.where(F.col("addr").isNotNull())
    out = flagged.groupBy("trace_id", F.col("addr").alias("dst")).agg(
        F.coalesce(F.sum(F.when(F.col("role") == 1, F.col("cnt"))), F.lit(0)).cast("long").alias("syns"),
        F.count_distinct(F.when(F.col("role") == 1, F.col("peer"))).cast("long").alias("sources"),
        F.coalesce(F.sum(F.when(F.col("role") == 2, F.col("cnt"))), F.lit(0)).cast("long").alias("answers"),
    )
    return out.where((F.col("syns") >= min_syns) & (F.col("answers") * 10 < F.col("syns")))


def icmp_sweep_sources(packets: DataFrame, min_targets: int = 50) -> DataFrame:
    """Sources sending ICMP to more than ``min_targets`` distinct destinations in a trace."""
    icmp = packets.where(F.col("ip_proto") == "1")
    combos = icmp.groupBy("trace_id", "ip_src", "ip_dst").agg(F.count(F.lit(1)).alias("cnt"))
    dec = combos.select("trace_id", trim_ws("ip_src").alias("src"), trim_ws("ip_dst").alias("dst"), "cnt")
    out = dec.where(F.col("src").isNotNull()).groupBy("trace_id", "src").agg(
        F.sum("cnt").cast("long").alias("frames"),
        F.count_distinct("dst").cast("long").alias("targets"),
    )
    return out.where(F.col("targets") > min_targets)


def dns_flood_targets(packets: DataFrame, min_queries: int = 100) -> DataFrame:
    """Destinations receiving at least ``min_queries`` UDP frames to port 53 in a trace."""
    udp = packets.where(F.col("ip_proto") == "17")
    combos = udp.groupBy("trace_id", "ip_src", "ip_dst", "udp_dstport").agg(F.count(F.lit(1)).alias("cnt"))
    dec = combos.where(decimal_value("udp_dstport") == 53).select(
        "trace_id", trim_ws("ip_src").alias("src"), trim_ws("ip_dst").alias("dst"), "cnt")
    out = dec.where(F.col("dst").isNotNull()).groupBy("trace_id", "dst").agg(
        F.sum("cnt").cast("long").alias("queries"),
        F.count_distinct("src").cast("long").alias("sources"),
    )
    return out.where(F.col("queries") >= min_queries)


OUTLIER_METRICS = ("vol", "num_pkts", "frac_tcp_pkts", "frac_udp_pkts", "frac_icmp_pkts", "frac_tcp_flags_syn")


def outlier_metrics(packets: DataFrame) -> DataFrame:
    """The six per-trace metrics screened for outliers, from one frequency plan."""
    wide = per_field(packets, ["frame_len", "ip_proto", "tcp_flags_syn"], packets_count=True, windows=False)
    pkts = "coalesce(`__pkt`.n, 0)"

    def ratio(num: str, den: str) -> str:
        return f"CASE WHEN {den} != 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"

    return wide.selectExpr(
        "trace_id",
        "frame_len.vsum AS vol",
        f"CAST({pkts} AS DOUBLE) AS num_pkts",
        ratio("coalesce(ip_proto.eq_6, 0)", pkts) + " AS frac_tcp_pkts",
        ratio("coalesce(ip_proto.eq_17, 0)", pkts) + " AS frac_udp_pkts",
        ratio("coalesce(ip_proto.eq_1, 0)", pkts) + " AS frac_icmp_pkts",
        ratio("coalesce(tcp_flags_syn.eq_1, 0)", "ip_proto.eq_6") + " AS frac_tcp_flags_syn",
    )


def feature_outliers(packets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """(trace_id, metric, value, z) for metrics more than ``threshold`` deviations from the mean."""
    metrics = outlier_metrics(packets)
    long = metrics.select("trace_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in OUTLIER_METRICS
    ]))).where(F.col("value").isNotNull())
    stats = long.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
    z = long.join(stats, "metric").where(F.col("sd") > 0).select(
        "trace_id", "metric", "value", ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z"))
    return z.where(F.abs(F.col("z")) > threshold)


# ---------------------------------------------------------------- reference SQL

_TCP_ROWS = f"""r AS (SELECT trace_id, {R.trim_ws('ip_src')} AS s, {R.trim_ws('ip_dst')} AS d,
  {R.dec('tcp_dstport')} AS port, {R.hexw('tcp_flags')} AS w FROM packets WHERE ip_proto = '6')"""

PORT_SCAN_SOURCES_SQL = f"""
WITH {_TCP_ROWS}
SELECT trace_id, s AS src, count(DISTINCT port) AS ports, count(*) AS syns, count(DISTINCT d) AS targets
FROM r WHERE (w & 2) != 0 AND (w & 16) = 0 AND s IS NOT NULL
GROUP BY trace_id, s HAVING count(DISTINCT port) > 50
"""

SYN_FLOOD_TARGETS_SQL = f"""
WITH {_TCP_ROWS},
syn AS (SELECT trace_id, d AS a, count(*) AS syns, count(DISTINCT s) AS sources FROM r
        WHERE (w & 2) != 0 AND (w & 16) = 0 AND d IS NOT NULL GROUP BY ALL),
ans AS (SELECT trace_id, s AS a, count(*) AS answers FROM r WHERE (w & 2) != 0 AND (w & 16) != 0 GROUP BY ALL)
SELECT syn.trace_id, syn.a AS dst, syns, sources, coalesce(answers, 0) AS answers
FROM syn LEFT JOIN ans ON syn.trace_id = ans.trace_id AND syn.a = ans.a
WHERE syns >= 100 AND 10 * coalesce(answers, 0) < syns
"""

FEATURE_OUTLIERS_SQL = f"""
WITH v AS ({features.TRACE_VOLUME_SQL}), p AS ({features.PROTOCOL_MIX_SQL}), f AS ({features.TCP_FLAG_SHARES_SQL}),
m AS (SELECT trace_id, vol, CAST(num_pkts AS DOUBLE) AS num_pkts, frac_tcp_pkts, frac_udp_pkts, frac_icmp_pkts,
        frac_tcp_flags_syn FROM v JOIN p USING (trace_id) JOIN f USING (trace_id)),
l AS ({" UNION ALL ".join(f"SELECT trace_id, '{x}' AS metric, {x} AS value FROM m" for x in OUTLIER_METRICS)}),
k AS (SELECT * FROM l WHERE value IS NOT NULL),
st AS (SELECT metric, avg(value) AS mean, stddev_pop(value) AS sd FROM k GROUP BY metric)
SELECT trace_id, metric, value, (value - mean) / sd AS z FROM k JOIN st USING (metric)
WHERE sd > 0 AND abs((value - mean) / sd) > 3
"""

ICMP_SWEEP_SOURCES_SQL = f"""
SELECT trace_id, {R.trim_ws('ip_src')} AS src, count(*) AS frames, count(DISTINCT {R.trim_ws('ip_dst')}) AS targets
FROM packets WHERE ip_proto = '1' AND ip_src IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT {R.trim_ws('ip_dst')}) > 50
"""

DNS_FLOOD_TARGETS_SQL = f"""
SELECT trace_id, {R.trim_ws('ip_dst')} AS dst, count(*) AS queries, count(DISTINCT {R.trim_ws('ip_src')}) AS sources
FROM packets WHERE ip_proto = '17' AND {R.dec('udp_dstport')} = 53 AND ip_dst IS NOT NULL
GROUP BY ALL HAVING count(*) >= 100
"""
