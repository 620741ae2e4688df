"""Who talks to whom: flow records, exposed services and changes in contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import decimal_value, epoch_decimal, hex_word, ipv4_value, is_ipv4, is_syn_ack, trim_ws


def port_number(c: str | Column) -> Column:
    """A port of plain digits up to 65535, NULL for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    port = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
    return F.when(port <= 65535, port)


def flow_records(packets: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """One-way TCP and UDP flows; a pause of more than ``idle_seconds`` starts a new one.

    Frames of one connection in the same slot of ``idle_seconds`` always belong
    together, so they are summed before any ordering. However many frames a
    connection has, only its slots are sorted.
    """
    slot = idle_seconds * 1_000_000
    tcp = F.col("ip_proto") == "6"
    frame_bytes = F.aggregate(F.split("frame_len", ","), F.lit(0.0),
                              lambda total, t: total + F.coalesce(decimal_value(t), F.lit(0.0)))
    words = F.transform(F.split("tcp_flags", ","), lambda t: hex_word(t))
    flags = F.aggregate(words, F.lit(None).cast("long"), lambda seen, w: F.coalesce(seen.bitwiseOR(w), seen, w))
    frames = packets.where(F.col("ip_proto").isin("6", "17") & is_ipv4("ip_src") & is_ipv4("ip_dst")).select(
        "trace_id", F.col("ip_proto").cast("int").alias("proto"),
        trim_ws("ip_src").alias("src"), port_number(F.when(tcp, F.col("tcp_srcport")).otherwise(F.col("udp_srcport"))).alias("src_port"),
        trim_ws("ip_dst").alias("dst"), port_number(F.when(tcp, F.col("tcp_dstport")).otherwise(F.col("udp_dstport"))).alias("dst_port"),
        F.floor(epoch_decimal("timestamp") * 1_000_000).cast("long").alias("us"),
        F.coalesce(frame_bytes, F.lit(0.0)).alias("bytes"), flags.alias("flags"))
    key = ["trace_id", "proto", "src", "src_port", "dst", "dst_port"]
    totals = [F.sum("bytes").alias("bytes"), F.bit_or("flags").alias("flags")]
    slots = (frames.dropna(subset=["src_port", "dst_port", "us"])
             .groupBy(*key, (F.col("us") - F.pmod("us", F.lit(slot))).alias("slot"))
             .agg(F.min("us").alias("low"), F.max("us").alias("high"), F.count(F.lit(1)).alias("frames"), *totals))
    in_time = Window.partitionBy(*key).orderBy("slot")
    starts = (F.col("low") - F.lag("high").over(in_time) > slot).cast("int")
    numbered = slots.withColumn("starts", F.coalesce(starts, F.lit(1))).withColumn("flow", F.sum("starts").over(in_time))
    return numbered.groupBy(*key, "flow").agg(
        F.timestamp_micros(F.min("low")).alias("start_at"), F.timestamp_micros(F.max("high")).alias("end_at"),
        F.sum("frames").alias("frames"), *totals).drop("flow")


def beacon_pairs(packets: DataFrame, min_starts: int = 5) -> DataFrame:
    """Host pairs and services by how regularly their flows start, as infected machines calling home do.

    ``period`` is the median gap between starts, in seconds; a pair is a beacon
    when at least 80 percent of its gaps are within a tenth of it.
    """
    key = ["trace_id", "proto", "src", "dst", "dst_port"]
    starts = flow_records(packets).select(*key, F.unix_micros("start_at").alias("us")).distinct()
    gap = F.col("us") - F.lag("us").over(Window.partitionBy(*key).orderBy("us"))
    gaps = starts.select(*key, gap.alias("gap"))
    # The first start of a pair has no gap and is ranked before all gaps.
    whole = Window.partitionBy(*key)
    ranked = gaps.select("*", F.row_number().over(whole.orderBy("gap")).alias("place"), F.count(F.lit(1)).over(whole).alias("starts"))
    median = F.max(F.when(F.col("place") == F.ceil((F.col("starts") - 1) / 2) + 1, F.col("gap"))).over(whole)
    known = ranked.where(F.col("starts") >= min_starts).withColumn("period", median)
    regular = F.abs(F.col("gap") - F.col("period")) * 10 <= F.col("period")
    share = F.avg(regular.cast("double"))
    return known.groupBy(*key, "starts", "period").agg(share.alias("regular_share")).select(
        *key, "starts", (F.col("period") / 1e6).alias("period"), "regular_share", (F.col("regular_share") >= 0.8).alias("beacon"))


def service_inventory(packets: DataFrame) -> DataFrame:
    """Addresses and ports that accepted TCP connections, with their clients and first and last day."""
    accepted = packets.where((F.col("ip_proto") == "6") & is_syn_ack(hex_word("tcp_flags"))
                             & is_ipv4("ip_src") & is_ipv4("ip_dst"))
    rows = accepted.select(
        "trace_id", "trace_day", trim_ws("ip_src").alias("server"), port_number("tcp_srcport").alias("port"),
        trim_ws("ip_dst").alias("client")).where(F.col("port").isNotNull())
    return rows.groupBy("server", "port").agg(
        F.count(F.lit(1)).alias("accepted"), F.count_distinct("client").alias("clients"),
        F.count_distinct("trace_id").alias("traces"), F.min("trace_day").alias("first_day"),
        F.max("trace_day").alias("last_day"))


def host_degree_changes(packets: DataFrame) -> DataFrame:
    """Per address, distinct peers on each capture day against the capture day before."""
    # One row per capture day, however many packets.
    days = packets.select("trace_day").distinct().select(
        "trace_day", F.lag("trace_day").over(Window.orderBy("trace_day")).alias("previous_day"))
    pairs = packets.select("trace_day", "ip_src", "ip_dst").distinct().select(
        "trace_day", ipv4_value("ip_src").alias("a"), ipv4_value("ip_dst").alias("b")).where("a != b")
    ends = F.array(F.struct(F.col("a").alias("address"), F.col("b").alias("peer")),
                   F.struct(F.col("b").alias("address"), F.col("a").alias("peer")))
    degrees = (pairs.select("trace_day", F.inline(ends)).distinct()
               .groupBy("trace_day", "address").agg(F.count(F.lit(1)).alias("peers")))
    # Each count is the present of its own day and the past of the next one.
    following = days.select(F.col("trace_day").alias("next_day"), F.col("previous_day").alias("trace_day"))
    none = F.lit(0).cast("long")
    roles = F.array(F.struct(F.col("trace_day").alias("day"), F.col("peers").alias("now"), none.alias("before")),
                    F.struct(F.col("next_day").alias("day"), none.alias("now"), F.col("peers").alias("before")))
    both = (degrees.join(following, "trace_day", "left").select("address", F.inline(roles))
            .groupBy("address", F.col("day").alias("trace_day"))
            .agg(F.sum("now").alias("peers"), F.sum("before").alias("previous_peers")))
    return both.join(days.where("previous_day IS NOT NULL"), "trace_day").select(
        "address", "trace_day", "previous_day", "peers", "previous_peers",
        (F.col("peers") - F.col("previous_peers")).alias("change"))


# ---------------------------------------------------------------- reference SQL

def _port(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) <= 65535 THEN CAST({x} AS INTEGER) END)"


_ENDS = f"{R.ipv4('ip_src')} IS NOT NULL AND {R.ipv4('ip_dst')} IS NOT NULL"

FLOW_RECORDS_SQL = f"""
WITH r AS (SELECT trace_id, CAST(ip_proto AS INTEGER) AS proto, {R.trim_ws('ip_src')} AS src,
    CASE WHEN ip_proto = '6' THEN {_port('tcp_srcport')} ELSE {_port('udp_srcport')} END AS src_port,
    {R.trim_ws('ip_dst')} AS dst,
    CASE WHEN ip_proto = '6' THEN {_port('tcp_dstport')} ELSE {_port('udp_dstport')} END AS dst_port,
    {R.epoch_us('timestamp')} AS us,
    coalesce(list_sum(list_transform(string_split(frame_len, ','), lambda t: {R.dec('t')})), 0) AS b,
    {R.hexw('tcp_flags')} AS w
  FROM packets WHERE ip_proto IN ('6', '17') AND {_ENDS}),
g AS (SELECT *, us - lag(us) OVER k AS gap FROM r WHERE src_port IS NOT NULL AND dst_port IS NOT NULL AND us IS NOT NULL
  WINDOW k AS (PARTITION BY trace_id, proto, src, src_port, dst, dst_port ORDER BY us)),
f AS (SELECT *, count(CASE WHEN gap > 60000000 THEN 1 END) OVER (
    PARTITION BY trace_id, proto, src, src_port, dst, dst_port ORDER BY us) AS flow FROM g)
SELECT trace_id, proto, src, src_port, dst, dst_port, {R.utc_micros('min(us)')} AS start_at,
  {R.utc_micros('max(us)')} AS end_at, count(*) AS frames, sum(b) AS bytes, bit_or(w) AS flags
FROM f GROUP BY trace_id, proto, src, src_port, dst, dst_port, flow
"""

BEACON_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT trace_id, proto, src, dst, dst_port, epoch_us(start_at) AS us FROM ({FLOW_RECORDS_SQL})),
g AS (SELECT *, us - lag(us) OVER (PARTITION BY trace_id, proto, src, dst, dst_port ORDER BY us) AS gap FROM s),
m AS (SELECT trace_id, proto, src, dst, dst_port, count(*) AS starts, quantile_disc(gap, 0.5) AS mid, list(gap) AS gaps
  FROM g GROUP BY ALL HAVING count(*) >= 5),
r AS (SELECT *, len(list_filter(gaps, lambda x: abs(x - mid) * 10 <= mid)) / (starts - 1) AS regular_share FROM m)
SELECT trace_id, proto, src, dst, dst_port, starts, mid / 1e6 AS period, regular_share, regular_share >= 0.8 AS beacon FROM r
"""

SERVICE_INVENTORY_SQL = f"""
SELECT {R.trim_ws('ip_src')} AS server, {_port('tcp_srcport')} AS port, count(*) AS accepted,
  count(DISTINCT {R.trim_ws('ip_dst')}) AS clients, count(DISTINCT trace_id) AS traces,
  min(trace_day) AS first_day, max(trace_day) AS last_day
FROM packets WHERE ip_proto = '6' AND {R.hexw('tcp_flags')} & 18 = 18 AND {_ENDS} AND {_port('tcp_srcport')} IS NOT NULL
GROUP BY ALL
"""

HOST_DEGREE_CHANGES_SQL = f"""
WITH l AS (SELECT trace_day, {R.ipv4('ip_src')} AS a, {R.ipv4('ip_dst')} AS b FROM packets),
p AS (SELECT trace_day, a AS address, b AS peer FROM l WHERE a != b UNION SELECT trace_day, b, a FROM l WHERE a != b),
n AS (SELECT trace_day, address, count(*) AS peers FROM p GROUP BY ALL),
d AS (SELECT trace_day, lag(trace_day) OVER (ORDER BY trace_day) AS previous_day FROM (SELECT DISTINCT trace_day FROM packets)),
x AS (SELECT DISTINCT address, d.trace_day, previous_day FROM d JOIN n ON n.trace_day IN (d.trace_day, previous_day)
      WHERE previous_day IS NOT NULL)
SELECT address, x.trace_day, previous_day, coalesce(n.peers, 0) AS peers, coalesce(o.peers, 0) AS previous_peers,
  coalesce(n.peers, 0) - coalesce(o.peers, 0) AS change
FROM x LEFT JOIN n USING (address, trace_day) LEFT JOIN n o ON o.address = x.address AND o.trace_day = previous_day
"""
