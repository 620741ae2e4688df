"""Traffic reports across the packet store.

Every report counts first and decodes later: rows are grouped on the raw
cells or tokens they need (combined map-side, so hot keys such as a flooding
source collapse before the shuffle), and each distinct text is decoded once.
Top-k lists rank within hash buckets before ranking candidates per group, so
no single task has to sort every address of a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import (
    capture_start,
    decimal_value,
    epoch_timestamp,
    hex_word,
    ipv4_value,
    is_syn,
    minute_bin,
    trim_ws,
)
from tracefold.functions.tokens import explode_fields, split_cell, whole_cell
from tracefold.operators.frequency import decoded_token_counts
from tracefold.schema import KEY_COLUMNS, EXPORT_FIELDS

ROW_FIELD = "__row"
V6_FIELD = "__v6"
PKT_FIELD = "__pkt"


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    item: str,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Exact top-k rows per group, ranked 1..k by ``order``.

    Rows are first ranked inside (group, hash bucket of ``item``) partitions,
    keeping k per bucket; the global top k of a group is always among those
    candidates, so the final ranking sorts at most k * buckets rows per group.
    """
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    pre = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    cand = pre.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def loaded_traces(packets: DataFrame) -> DataFrame:
    """Traces in the packet store with their day (least stored value) and row count."""
    return packets.groupBy("trace_id").agg(
        F.min("trace_day").alias("trace_day"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def daily_traffic_summary(packets: DataFrame) -> DataFrame:
    """Per capture day: traces, frames, packets, bytes, protocol tokens and IPv6 frames."""
    v6 = F.when(F.array_contains(split_cell("ip_version"), "6"), F.array(F.lit("1")))
    extra = [
        (ROW_FIELD, F.array(F.lit("1"))),
        (V6_FIELD, v6),
        (PKT_FIELD, whole_cell("frame_len")),
    ]
    dec = decoded_token_counts(packets, ["frame_len", "ip_proto"], ("trace_day", "trace_id"), extra)
    field, num, cnt = F.col("field"), F.col("num"), F.col("cnt")

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, cnt)), F.lit(0)).cast("long")

    per_trace = dec.groupBy("trace_day", "trace_id").agg(
        n(field == ROW_FIELD).alias("frames"),
        n((field == PKT_FIELD) & num.isNotNull()).alias("pkts"),
        F.sum(F.when((field == "frame_len") & num.isNotNull(), cnt * num)).alias("bytes"),
        n((field == "ip_proto") & (num == 6)).alias("tcp"),
        n((field == "ip_proto") & (num == 17)).alias("udp"),
        n((field == "ip_proto") & (num == 1)).alias("icmp"),
        n((field == "ip_proto") & (num == 47)).alias("gre"),
        n(field == V6_FIELD).alias("ipv6_frames"),
    )
    sums = [F.sum(c).cast("long").alias(c) for c in ("frames", "pkts")]
    sums.append(F.sum("bytes").alias("bytes"))
    sums += [F.sum(c).cast("long").alias(c) for c in ("tcp", "udp", "icmp", "gre", "ipv6_frames")]
    return per_trace.groupBy("trace_day").agg(F.count(F.lit(1)).cast("long").alias("traces"), *sums)


def address_token_counts(packets: DataFrame, fields: Sequence[str], by: Sequence[str]) -> DataFrame:
    """(by..., field, address, cnt): trimmed non-empty address tokens, counted."""
    toks = explode_fields(packets, fields, by).where(F.col("token") != "")
    raw = toks.groupBy(*by, "field", "token").agg(F.count(F.lit(1)).alias("cnt"))
    trimmed = raw.select(*by, "field", trim_ws("token").alias("address"), "cnt")
    return trimmed.groupBy(*by, "field", "address").agg(F.sum("cnt").cast("long").alias("cnt"))


def top_source_addresses(packets: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest source address texts of each day, counted in tokens."""
    counts = address_token_counts(packets, ["ip_src"], ("trace_day",)).select(
        "trace_day", F.col("address").alias("src"), F.col("cnt").alias("tokens"))
    order = [F.col("tokens").desc(), F.col("src").asc()]
    ranked = top_k_per_group(counts, ["trace_day"], order, k, item="src")
    return ranked.select("trace_day", "rank", "src", "tokens")


def top_tcp_services(packets: DataFrame, k: int = 20) -> DataFrame:
    """The k most used TCP destination ports with share and spread over traces and days."""
    dec = decoded_token_counts(packets, ["tcp_dstport"], ("trace_id", "trace_day")).where(F.col("num").isNotNull())
    per = dec.groupBy("num", "trace_id", "trace_day").agg(F.sum("cnt").alias("cnt"))
    ports = per.groupBy("num").agg(
        F.sum("cnt").cast("long").alias("tokens"),
        F.count_distinct("trace_id").cast("long").alias("traces"),
        F.count_distinct("trace_day").cast("long").alias("days"),
    )
    total = ports.agg(F.sum("tokens")).scalar()
    top = ports.orderBy(F.col("tokens").desc(), F.col("num").asc()).limit(k)
    w = Window.orderBy(F.col("tokens").desc(), F.col("num").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("num").try_cast("int").alias("port"),
        "tokens",
        (F.col("tokens") / total).alias("share"),
        "traces", "days",
    )


def protocol_names_mix(packets: DataFrame, protocol_codes: DataFrame) -> DataFrame:
    """Token counts of every protocol number per day, named from the code table."""
    dec = decoded_token_counts(packets, ["ip_proto"], ("trace_day",)).where(F.col("num").isNotNull())
    per = dec.groupBy("trace_day", "num").agg(F.sum("cnt").cast("long").alias("tokens"))
    day_total = F.sum("tokens").over(Window.partitionBy("trace_day"))
    codes = protocol_codes.select(F.col("proto_code").cast("double").alias("num"), "keyword")
    named = per.join(codes, "num", "left")
    return named.select(
        "trace_day",
        F.col("num").try_cast("int").alias("proto_code"),
        F.coalesce(F.col("keyword"), F.lit("unassigned")).alias("keyword"),
        "tokens",
        (F.col("tokens") / day_total).alias("share"),
    )


def _frame_bytes(cell: Column) -> Column:
    """Sum of the finite decimal tokens of a frame_len cell, 0 when none."""
    return F.coalesce(F.aggregate(split_cell(cell), F.lit(0.0),
                                  lambda acc, t: acc + F.coalesce(decimal_value(t), F.lit(0.0))), F.lit(0.0))


def per_minute_traffic(packets: DataFrame) -> DataFrame:
    """Frames, bytes and connection attempts per trace and UTC minute of capture time."""
    rows = packets.select("trace_id", minute_bin("timestamp").alias("minute"), "frame_len", "tcp_flags")
    rows = rows.where(F.col("minute").isNotNull())
    combos = rows.groupBy("trace_id", "minute", "frame_len", "tcp_flags").agg(F.count(F.lit(1)).alias("cnt"))
    word = hex_word("tcp_flags")
    dec = combos.select(
        "trace_id", "minute", "cnt",
        _frame_bytes(F.col("frame_len")).alias("b"),
        F.coalesce(is_syn(word), F.lit(False)).alias("syn"),
    )
    return dec.groupBy("trace_id", "minute").agg(
        F.sum("cnt").cast("long").alias("frames"),
        F.sum(F.col("cnt") * F.col("b")).alias("bytes"),
        F.coalesce(F.sum(F.when(F.col("syn"), F.col("cnt"))), F.lit(0)).cast("long").alias("syns"),
    )


def _time_faults() -> list[Column]:
    """Frames before and after the 15 minutes from ``start``, and frames without a readable ``ts``."""
    ts, start = F.col("ts"), F.col("start")
    return [
        F.count(F.when(ts < start, 1)).cast("long").alias("early"),
        F.count(F.when(ts >= start + F.expr("INTERVAL 900 SECONDS"), 1)).cast("long").alias("late"),
        F.count(F.when(ts.isNull(), 1)).cast("long").alias("bad"),
    ]


def trace_time_quality(packets: DataFrame) -> DataFrame:
    """First and last frame time, frames outside the 15-minute window, unreadable times."""
    rows = packets.select("trace_id", epoch_timestamp("timestamp").alias("ts"),
                          capture_start("trace_id").alias("start"))
    return rows.groupBy("trace_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *_time_faults())


def trace_time_quality_by_day(packets: DataFrame) -> DataFrame:
    """Traces and frames per capture day, frames outside the 15-minute window, unreadable times.

    Only plain digits with an optional fraction count as a readable time here.
    """
    plain = F.when(trim_ws("timestamp").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("timestamp"))
    rows = packets.select("trace_day", "trace_id", epoch_timestamp(plain).alias("ts"),
                          capture_start("trace_id").alias("start"))
    traces = rows.groupBy("trace_day", "trace_id").agg(F.count(F.lit(1)).alias("frames"), *_time_faults())
    return traces.groupBy("trace_day").agg(
        F.count(F.lit(1)).alias("traces"), *[F.sum(c).alias(c) for c in ("frames", "early", "late", "bad")])


def duplicate_frames(packets: DataFrame) -> DataFrame:
    """Exactly repeated frames per trace (all 25 columns equal, NULLs equal).

    Frames are told apart by a SHA-256 digest of their columns, which takes a
    fraction of the memory of whole rows. Each cell goes in with its length, and
    a NULL without one, so different frames never make the same text.
    """
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
             for c in [*KEY_COLUMNS, *EXPORT_FIELDS]]
    frames = packets.select("trace_id", F.unhex(F.sha2(F.concat(*cells), 256)).alias("frame"))
    groups = frames.groupBy("trace_id", "frame").agg(F.count(F.lit(1)).alias("cnt"))
    return groups.groupBy("trace_id").agg(
        F.sum("cnt").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        (F.sum("cnt") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.max("cnt").cast("long").alias("largest_group"),
    )


def traffic_matrix_prefix16(packets: DataFrame) -> DataFrame:
    """Frames and bytes between source and destination /16 prefixes per day."""
    combos = (packets.groupBy("trace_day", "ip_src", "ip_dst", "frame_len")
              .agg(F.count(F.lit(1)).alias("cnt")))
    src, dst = trim_ws("ip_src"), trim_ws("ip_dst")

    def prefix(c: Column) -> Column:
        parts = F.split(c, r"\.")
        return F.concat_ws(".", F.get(parts, 0).cast("long").cast("string"), F.get(parts, 1).cast("long").cast("string"))

    ok = ipv4_value(F.col("ip_src")).isNotNull() & ipv4_value(F.col("ip_dst")).isNotNull() \
        & ~F.col("ip_src").contains(",") & ~F.col("ip_dst").contains(",")
    dec = combos.where(ok).select(
        "trace_day", prefix(src).alias("src_prefix"), prefix(dst).alias("dst_prefix"), "cnt",
        _frame_bytes(F.col("frame_len")).alias("b"))
    return dec.groupBy("trace_day", "src_prefix", "dst_prefix").agg(
        F.sum("cnt").cast("long").alias("frames"),
        F.sum(F.col("cnt") * F.col("b")).alias("bytes"),
    )


def valid_address_tokens(packets: DataFrame, fields: Sequence[str], by: Sequence[str]) -> DataFrame:
    """(by..., field, address, cnt) for trimmed tokens that are valid dotted quads."""
    counts = address_token_counts(packets, fields, by)
    return counts.where(ipv4_value(F.col("address")).isNotNull())


def address_persistence(packets: DataFrame, min_traces: int = 5) -> DataFrame:
    """Addresses seen in at least ``min_traces`` traces, with day span and field counts."""
    counts = valid_address_tokens(packets, ["ip_src", "ip_dst"], ("trace_id", "trace_day"))
    per = counts.groupBy("address", "trace_id", "trace_day").agg(
        F.sum(F.when(F.col("field") == "ip_src", F.col("cnt"))).alias("s"),
        F.sum(F.when(F.col("field") == "ip_dst", F.col("cnt"))).alias("d"),
    )
    out = per.groupBy("address").agg(
        F.count_distinct("trace_id").cast("long").alias("traces"),
        F.count_distinct("trace_day").cast("long").alias("days"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("as_src"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("as_dst"),
        F.min("trace_day").alias("first_day"),
        F.max("trace_day").alias("last_day"),
    )
    return out.where(F.col("traces") >= min_traces)


def new_sources_per_day(packets: DataFrame) -> DataFrame:
    """Distinct, first-seen and cumulative source addresses per capture day."""
    per = valid_address_tokens(packets, ["ip_src"], ("trace_day",)).select("trace_day", "address").distinct()
    first = Window.partitionBy("address")
    marked = per.withColumn("first_day", F.min("trace_day").over(first))
    daily = marked.groupBy("trace_day").agg(
        F.count(F.lit(1)).cast("long").alias("sources"),
        F.count(F.when(F.col("trace_day") == F.col("first_day"), 1)).cast("long").alias("new_sources"),
    )
    days = packets.select("trace_day").distinct()
    full = days.join(daily, "trace_day", "left").fillna(0, ["sources", "new_sources"])
    # One row per calendar day: the running total needs all days in order.
    running = Window.orderBy("trace_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select(
        "trace_day",
        F.col("sources").cast("long").alias("sources"),
        F.col("new_sources").cast("long").alias("new_sources"),
        F.sum("new_sources").over(running).cast("long").alias("cumulative"),
    )


def _normalized_entropy(n: Column, s: Column, k: Column) -> Column:
    """Entropy from n = sum c, s = sum c*log2(c), k = distinct values; 0 for k = 1."""
    h = F.log2(n) - s / n
    return F.when(k == 1, F.lit(0.0)).when(k > 1, h / F.log2(k))


def interval_feature_matrix(packets: DataFrame) -> DataFrame:
    """Per trace and minute: frames, bytes and address and port entropies."""
    rows = packets.withColumn("bin", minute_bin("timestamp")).where(F.col("bin").isNotNull())
    toks = explode_fields(rows, ["frame_len", "ip_src", "ip_dst", "tcp_dstport"], ("trace_id", "bin"),
                          extra=[(ROW_FIELD, F.array(F.lit("1")))])
    raw = toks.groupBy("trace_id", "bin", "field", "token").agg(F.count(F.lit(1)).alias("cnt"))
    field, token = F.col("field"), F.col("token")
    is_addr = field.isin("ip_src", "ip_dst")
    trimmed = trim_ws(token)
    value = (F.when(is_addr & (token != ""), trimmed)
             .when(field.isin("frame_len", "tcp_dstport"), decimal_value(token).cast("string"))
             .when(field == ROW_FIELD, token))
    vals = (raw.select("trace_id", "bin", "field", value.alias("value"), "cnt").where(F.col("value").isNotNull())
            .groupBy("trace_id", "bin", "field", "value").agg(F.sum("cnt").alias("cnt")))
    per_field = vals.groupBy("trace_id", "bin", "field").agg(
        F.sum("cnt").alias("n"),
        F.sum(F.col("cnt") * F.log2("cnt")).alias("s"),
        F.count(F.lit(1)).alias("k"),
        F.sum(F.when(F.col("field") == "frame_len", F.col("cnt") * F.col("value").try_cast("double"))).alias("total"),
    )
    ent = _normalized_entropy(F.col("n"), F.col("s"), F.col("k"))
    f = F.col("field")
    return per_field.groupBy("trace_id", "bin").agg(
        F.coalesce(F.max(F.when(f == ROW_FIELD, F.col("n"))), F.lit(0)).cast("long").alias("frames"),
        F.coalesce(F.max(F.when(f == "frame_len", F.col("total"))), F.lit(0.0)).alias("bytes"),
        F.max(F.when(f == "ip_src", ent)).alias("src_entropy"),
        F.max(F.when(f == "ip_dst", ent)).alias("dst_entropy"),
        F.max(F.when(f == "tcp_dstport", ent)).alias("dport_entropy"),
    ).where(F.col("frames") > 0)


# ---------------------------------------------------------------- reference SQL

LOADED_TRACES_SQL = "SELECT trace_id, min(trace_day) AS trace_day, count(*) AS rows FROM packets GROUP BY trace_id"

SCAN_DAY_RANGE_SQL = ("SELECT trace_id, trace_day, " + ", ".join(EXPORT_FIELDS)
                      + " FROM packets WHERE trace_day >= '20190311' AND trace_day <= '20190317'")

DAILY_TRAFFIC_SUMMARY_SQL = f"""
WITH r AS (SELECT trace_day, count(DISTINCT trace_id) AS traces, count(*) AS frames,
             count(CASE WHEN {R.dec('frame_len')} IS NOT NULL THEN 1 END) AS pkts,
             count(CASE WHEN list_contains(string_split(ip_version, ','), '6') THEN 1 END) AS ipv6_frames
           FROM packets GROUP BY trace_day),
b AS (SELECT trace_day, sum({R.dec('token')}) AS bytes FROM ({R.tokens('packets', 'frame_len', 'trace_day')}) GROUP BY trace_day),
p AS (SELECT trace_day, {R.dec('token')} AS v FROM ({R.tokens('packets', 'ip_proto', 'trace_day')})),
pc AS (SELECT trace_day, count(CASE WHEN v = 6 THEN 1 END) AS tcp, count(CASE WHEN v = 17 THEN 1 END) AS udp,
         count(CASE WHEN v = 1 THEN 1 END) AS icmp, count(CASE WHEN v = 47 THEN 1 END) AS gre FROM p GROUP BY trace_day)
SELECT r.trace_day, traces, frames, pkts, bytes, coalesce(tcp, 0) AS tcp, coalesce(udp, 0) AS udp,
  coalesce(icmp, 0) AS icmp, coalesce(gre, 0) AS gre, ipv6_frames
FROM r LEFT JOIN b USING (trace_day) LEFT JOIN pc USING (trace_day)
"""

TOP_SOURCE_ADDRESSES_SQL = f"""
WITH t AS ({R.tokens('packets', 'ip_src', 'trace_day')}),
c AS (SELECT trace_day, {R.trim_ws('token')} AS src, count(*) AS tokens FROM t WHERE token != '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trace_day ORDER BY tokens DESC, src ASC) AS rank FROM c)
SELECT trace_day, CAST(rank AS INTEGER) AS rank, src, tokens FROM r WHERE rank <= 10
"""

TOP_TCP_SERVICES_SQL = f"""
WITH t AS ({R.tokens('packets', 'tcp_dstport', 'trace_id, trace_day')}),
d AS (SELECT trace_id, trace_day, {R.dec('token')} AS v FROM t),
c AS (SELECT v, count(*) AS tokens, count(DISTINCT trace_id) AS traces, count(DISTINCT trace_day) AS days
      FROM d WHERE v IS NOT NULL GROUP BY v),
r AS (SELECT *, row_number() OVER (ORDER BY tokens DESC, v ASC) AS rank, tokens / sum(tokens) OVER () AS share FROM c)
SELECT CAST(rank AS INTEGER) AS rank, CAST(v AS INTEGER) AS port, tokens, share, traces, days FROM r WHERE rank <= 20
"""

PROTOCOL_NAMES_MIX_SQL = f"""
WITH t AS ({R.tokens('packets', 'ip_proto', 'trace_day')}),
c AS (SELECT trace_day, {R.dec('token')} AS v, count(*) AS tokens FROM t GROUP BY ALL HAVING v IS NOT NULL)
SELECT trace_day, CAST(v AS INTEGER) AS proto_code, coalesce(k.keyword, 'unassigned') AS keyword, tokens,
  tokens / sum(tokens) OVER (PARTITION BY trace_day) AS share
FROM c LEFT JOIN protocol_codes k ON k.proto_code = c.v
"""

_BYTES = f"coalesce(list_sum(list_transform(string_split(frame_len, ','), lambda x: coalesce({R.dec('x')}, 0.0))), 0.0)"
_WORD = R.hexw("tcp_flags")

PER_MINUTE_TRAFFIC_SQL = f"""
WITH r AS (SELECT trace_id, {R.minute_of('timestamp')} AS minute, {_BYTES} AS b, {_WORD} AS w FROM packets)
SELECT trace_id, minute, count(*) AS frames, sum(b) AS bytes,
  count(CASE WHEN (w & 2) != 0 AND (w & 16) = 0 THEN 1 END) AS syns
FROM r WHERE minute IS NOT NULL GROUP BY trace_id, minute
"""

TRACE_TIME_QUALITY_SQL = f"""
WITH r AS (SELECT trace_id, {R.epoch_us('timestamp')} AS us,
             CASE WHEN regexp_full_match(substr(trace_id, 1, 12), '[0-9]{{12}}')
               THEN timezone('UTC', try_strptime(substr(trace_id, 1, 12), '%Y%m%d%H%M')) END AS start
           FROM packets)
SELECT trace_id, {R.utc_micros('min(us)')} AS first_ts, {R.utc_micros('max(us)')} AS last_ts,
  count(CASE WHEN {R.utc_micros('us')} < start THEN 1 END) AS early,
  count(CASE WHEN {R.utc_micros('us')} >= start + INTERVAL 900 SECOND THEN 1 END) AS late,
  count(CASE WHEN us IS NULL THEN 1 END) AS bad
FROM r GROUP BY trace_id
"""

TRACE_TIME_QUALITY_BY_DAY_SQL = f"""
WITH r AS (SELECT trace_day, trace_id,
             CASE WHEN regexp_full_match({R.trim_ws('timestamp')}, '[0-9]+(\\.[0-9]+)?') THEN {R.epoch_us('timestamp')} END AS us,
             CASE WHEN regexp_full_match(substr(trace_id, 1, 12), '[0-9]{{12}}')
               THEN epoch_us(try_strptime(substr(trace_id, 1, 12), '%Y%m%d%H%M')) END AS start
           FROM packets)
SELECT trace_day, count(DISTINCT trace_id) AS traces, count(*) AS frames, count(CASE WHEN us < start THEN 1 END) AS early,
  count(CASE WHEN us >= start + 900000000 THEN 1 END) AS late, count(CASE WHEN us IS NULL THEN 1 END) AS bad
FROM r GROUP BY trace_day
"""

DUPLICATE_FRAMES_SQL = f"""
WITH g AS (SELECT trace_id, count(*) AS c FROM packets GROUP BY trace_id, trace_day, {', '.join(EXPORT_FIELDS)})
SELECT trace_id, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated, max(c) AS largest_group
FROM g GROUP BY trace_id
"""

_PREFIX = "CAST(CAST(split_part({t}, '.', 1) AS BIGINT) AS VARCHAR) || '.' || CAST(CAST(split_part({t}, '.', 2) AS BIGINT) AS VARCHAR)"

TRAFFIC_MATRIX_PREFIX16_SQL = f"""
WITH r AS (SELECT trace_day, {R.trim_ws('ip_src')} AS s, {R.trim_ws('ip_dst')} AS d, {_BYTES} AS b FROM packets
           WHERE NOT contains(ip_src, ',') AND NOT contains(ip_dst, ',')
             AND {R.ipv4('ip_src')} IS NOT NULL AND {R.ipv4('ip_dst')} IS NOT NULL)
SELECT trace_day, {_PREFIX.format(t='s')} AS src_prefix, {_PREFIX.format(t='d')} AS dst_prefix,
  count(*) AS frames, sum(b) AS bytes
FROM r GROUP BY ALL
"""

_VALID_ADDR = f"""t AS ({R.tokens_of('packets', ['ip_src', 'ip_dst'], 'trace_id, trace_day')}),
a AS (SELECT trace_id, trace_day, field, {R.trim_ws('token')} AS address FROM t
      WHERE {R.ipv4('token')} IS NOT NULL)"""

ADDRESS_PERSISTENCE_SQL = f"""
WITH {_VALID_ADDR}
SELECT address, count(DISTINCT trace_id) AS traces, count(DISTINCT trace_day) AS days,
  count(CASE WHEN field = 'ip_src' THEN 1 END) AS as_src, count(CASE WHEN field = 'ip_dst' THEN 1 END) AS as_dst,
  min(trace_day) AS first_day, max(trace_day) AS last_day
FROM a GROUP BY address HAVING count(DISTINCT trace_id) >= 5
"""

NEW_SOURCES_PER_DAY_SQL = f"""
WITH {_VALID_ADDR},
s AS (SELECT DISTINCT trace_day, address FROM a WHERE field = 'ip_src'),
f AS (SELECT address, min(trace_day) AS first_day FROM s GROUP BY address),
days AS (SELECT DISTINCT trace_day FROM packets),
per AS (SELECT trace_day, count(*) AS sources FROM s GROUP BY trace_day),
new AS (SELECT first_day AS trace_day, count(*) AS new_sources FROM f GROUP BY first_day)
SELECT d.trace_day, coalesce(sources, 0) AS sources, coalesce(new_sources, 0) AS new_sources,
  CAST(sum(coalesce(new_sources, 0)) OVER (ORDER BY d.trace_day) AS BIGINT) AS cumulative
FROM days d LEFT JOIN per USING (trace_day) LEFT JOIN new USING (trace_day)
"""

INTERVAL_FEATURE_MATRIX_SQL = f"""
WITH r AS (SELECT *, {R.minute_of('timestamp')} AS bin FROM packets),
rb AS (SELECT trace_id, bin, count(*) AS frames FROM r WHERE bin IS NOT NULL GROUP BY ALL),
t AS ({R.tokens_of('r', ['frame_len', 'ip_src', 'ip_dst', 'tcp_dstport'], 'trace_id, bin')}),
v AS (SELECT trace_id, bin, field,
        CASE WHEN field IN ('ip_src', 'ip_dst') AND token != '' THEN {R.trim_ws('token')}
             WHEN field IN ('frame_len', 'tcp_dstport') THEN CAST({R.dec('token')} AS VARCHAR) END AS value,
        {R.dec('token')} AS x
      FROM t WHERE bin IS NOT NULL),
c AS (SELECT trace_id, bin, field, value, count(*) AS c, sum(x) AS s FROM v WHERE value IS NOT NULL GROUP BY ALL),
n AS (SELECT trace_id, bin, field, sum(c) AS n, count(*) AS k, sum(s) AS total FROM c GROUP BY ALL),
e AS (SELECT c.trace_id, c.bin, c.field, CASE WHEN n.k = 1 THEN 0.0 WHEN n.k > 1 THEN sum(c.c / n.n * log2(n.n / c.c)) / log2(n.k) END AS h,
        max(n.total) AS total
      FROM c JOIN n USING (trace_id, bin, field) GROUP BY c.trace_id, c.bin, c.field, n.k)
SELECT rb.trace_id, rb.bin, rb.frames,
  coalesce(max(CASE WHEN e.field = 'frame_len' THEN e.total END), 0.0) AS bytes,
  max(CASE WHEN e.field = 'ip_src' THEN e.h END) AS src_entropy,
  max(CASE WHEN e.field = 'ip_dst' THEN e.h END) AS dst_entropy,
  max(CASE WHEN e.field = 'tcp_dstport' THEN e.h END) AS dport_entropy
FROM rb LEFT JOIN e USING (trace_id, bin) GROUP BY rb.trace_id, rb.bin, rb.frames
"""
