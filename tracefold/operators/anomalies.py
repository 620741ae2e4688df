"""Anomaly labels: de-duplication, per-trace summaries and matching to frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import decimal_value, epoch_decimal, hex_word, trim_ws
from tracefold.functions.tokens import split_cell

LABEL_COLUMNS = ("trace_id", "label", "taxonomy", "src_ip", "dst_ip", "src_port", "dst_port",
                 "t_start", "t_end", "detectors")


def dedupe_anomaly_labels(labels: DataFrame) -> DataFrame:
    """One row per group of reports equal in all columns but the id (NULLs equal)."""
    groups = labels.groupBy(*LABEL_COLUMNS).agg(
        F.min("anomaly_id").alias("anomaly_id"), F.count(F.lit(1)).cast("long").alias("copies"))
    return groups.select("anomaly_id", *LABEL_COLUMNS, "copies",
                         (F.col("t_end") >= F.col("t_start")).alias("valid"))


def anomaly_label_summary(labels: DataFrame, packets: DataFrame) -> DataFrame:
    """Per labelled trace: distinct anomalies per label class, storage and taxonomy spread."""
    uniq = dedupe_anomaly_labels(labels)
    label = F.col("label")
    per = uniq.groupBy("trace_id").agg(
        F.count(F.when(label == "anomalous", 1)).cast("long").alias("anomalous"),
        F.count(F.when(label == "suspicious", 1)).cast("long").alias("suspicious"),
        F.count(F.when(label == "notice", 1)).cast("long").alias("notice"),
        F.count(F.when(~label.isin("anomalous", "suspicious", "notice") | label.isNull(), 1)).cast("long").alias("other"),
        F.min("t_start").alias("first_start"),
        F.count_distinct("taxonomy").cast("long").alias("taxonomies"),
    )
    stored = packets.select("trace_id").distinct().withColumn("stored", F.lit(True))
    out = per.join(stored, "trace_id", "left")
    return out.select("trace_id", "anomalous", "suspicious", "notice", "other",
                      F.coalesce(F.col("stored"), F.lit(False)).alias("stored"), "first_start", "taxonomies")


# Labels from the strongest to the weakest.
LABEL_ORDER = ("anomalous", "suspicious", "notice")


def active_anomalies(labels: DataFrame, *columns: str) -> DataFrame:
    """(trace_id, minute, active): the anomalies that cover each minute of a trace, as one array.

    A frame meets one row of this table at most, so joining it copies no frame,
    however many anomalies describe it. Repeated reports with equal ``columns``
    and extent come together.
    """
    first, last = (F.floor(F.unix_micros(t) / 60e6).cast("long") for t in ("t_start", "t_end"))
    anomaly = F.struct(
        *columns, "src_ip", "dst_ip", F.col("src_port").cast("double").alias("src_port"),
        F.col("dst_port").cast("double").alias("dst_port"),
        F.unix_micros("t_start").alias("us0"), F.unix_micros("t_end").alias("us1"))
    return (labels.where(F.col("t_end") >= F.col("t_start"))
            .select("trace_id", F.explode(F.sequence(first, last)).alias("minute"), anomaly.alias("anomaly"))
            .groupBy("trace_id", "minute").agg(F.collect_set("anomaly").alias("active")))


def _tokens(*cells: str):
    """Tokens of several cells, NULL cells having none."""
    return F.concat(*[F.coalesce(split_cell(c), F.array().cast("array<string>")) for c in cells])


def _trimmed(cell: str):
    return F.transform(_tokens(cell), trim_ws)


def _ports(*cells: str):
    return F.filter(F.transform(_tokens(*cells), lambda t: decimal_value(t)), lambda v: v.isNotNull())


def _describes(a):
    """Whether anomaly ``a`` covers the time of a frame and agrees with its addresses and ports."""
    agrees = (F.col("us") >= a["us0"]) & (F.col("us") <= a["us1"])
    for field, values in (("src_ip", "srcs"), ("dst_ip", "dsts"), ("src_port", "sports"), ("dst_port", "dports")):
        agrees = agrees & (a[field].isNull() | F.array_contains(F.col(values), a[field]))
    return agrees


def _possible(a):
    """A cheap test that every frame passes which anomaly ``a`` describes: time, and addresses as text."""
    fits = (F.col("us") >= a["us0"]) & (F.col("us") <= a["us1"])
    for field, cell in (("src_ip", "ip_src"), ("dst_ip", "ip_dst")):
        fits = fits & (a[field].isNull() | F.contains(F.col(cell), a[field]))
    return fits


def _frame_bytes():
    return F.coalesce(F.aggregate(split_cell("frame_len"), F.lit(0.0),
                                  lambda acc, t: acc + F.coalesce(decimal_value(t), F.lit(0.0))), F.lit(0.0))


def _timed(packets: DataFrame) -> DataFrame:
    ts = epoch_decimal("timestamp")
    return packets.withColumns({"us": ts * 1000000, "minute": F.floor(ts / 60).cast("long")})


def matched_frames(labels: DataFrame, packets: DataFrame) -> DataFrame:
    """(anomaly_id, trace_id, frame attributes) for every stored frame an anomaly describes.

    Only frames that an anomaly can describe by time and address are decoded.
    """
    timed = _timed(packets).join(active_anomalies(labels, "anomaly_id"), ["trace_id", "minute"])
    near = timed.where(F.exists("active", _possible)).select(
        "trace_id", "us", "active", _trimmed("ip_src").alias("srcs"), _trimmed("ip_dst").alias("dsts"),
        _ports("tcp_srcport", "udp_srcport").alias("sports"), _ports("tcp_dstport", "udp_dstport").alias("dports"),
        _frame_bytes().alias("b"), decimal_value(F.get(split_cell("ip_proto"), 0)).alias("proto"),
        hex_word("tcp_flags").alias("w"))
    found = near.withColumn("anomaly", F.explode(F.filter("active", _describes)))
    return found.select("anomaly.anomaly_id", "trace_id", "srcs", "dsts", "sports", "dports", "b", "proto", "w")


def anomalous_traffic_share(labels: DataFrame, packets: DataFrame) -> DataFrame:
    """(trace_id, label, frames, bytes, share): each frame counted once, under the strongest label that describes it."""
    strength = F.array_position(F.array(*[F.lit(x) for x in LABEL_ORDER]), F.col("label")).cast("int")
    active = active_anomalies(labels.where(F.col("label").isin(*LABEL_ORDER)).withColumn("strength", strength), "strength")
    near = _timed(packets).join(active, ["trace_id", "minute"], "left").withColumn("near", F.exists("active", _possible))
    cells = {"srcs": _trimmed("ip_src"), "dsts": _trimmed("ip_dst"), "sports": _ports("tcp_srcport", "udp_srcport"),
             "dports": _ports("tcp_dstport", "udp_dstport")}
    frames = near.select("trace_id", "us", _frame_bytes().alias("b"), F.when(F.col("near"), F.col("active")).alias("active"),
                         *[F.when(F.col("near"), values).alias(name) for name, values in cells.items()])
    strongest = F.array_min(F.transform(F.filter("active", _describes), lambda a: a["strength"]))
    per = frames.groupBy("trace_id", strongest.alias("strength")).agg(
        F.count(F.lit(1)).alias("frames"), F.sum("b").alias("bytes"))
    label = F.coalesce(F.get(F.array(*[F.lit(x) for x in LABEL_ORDER]), F.col("strength") - 1), F.lit("none"))
    return per.select("trace_id", label.alias("label"), "frames", "bytes",
                      (F.col("frames") / F.sum("frames").over(Window.partitionBy("trace_id"))).alias("share"))


def anomaly_packet_match(labels: DataFrame, packets: DataFrame) -> DataFrame:
    """Frames and bytes of the stored frames each labelled anomaly describes."""
    matched = matched_frames(labels, packets).groupBy("anomaly_id").agg(
        F.count(F.lit(1)).cast("long").alias("frames"), F.sum("b").alias("bytes"))
    stored = packets.select("trace_id").distinct()
    ids = labels.select("anomaly_id", "trace_id").join(stored, "trace_id", "left_semi")
    out = ids.join(matched, "anomaly_id", "left")
    return out.select("anomaly_id", "trace_id",
                      F.coalesce(F.col("frames"), F.lit(0)).cast("long").alias("frames"),
                      F.coalesce(F.col("bytes"), F.lit(0.0)).alias("bytes"))


# ---------------------------------------------------------------- reference SQL

_COLS = ", ".join(LABEL_COLUMNS)

DEDUPE_ANOMALY_LABELS_SQL = f"""
SELECT min(anomaly_id) AS anomaly_id, {_COLS}, count(*) AS copies, t_end >= t_start AS valid
FROM anomaly_labels GROUP BY {_COLS}
"""

ANOMALY_LABEL_SUMMARY_SQL = f"""
WITH u AS ({DEDUPE_ANOMALY_LABELS_SQL})
SELECT trace_id,
  count(CASE WHEN label = 'anomalous' THEN 1 END) AS anomalous,
  count(CASE WHEN label = 'suspicious' THEN 1 END) AS suspicious,
  count(CASE WHEN label = 'notice' THEN 1 END) AS notice,
  count(CASE WHEN label IS NULL OR label NOT IN ('anomalous', 'suspicious', 'notice') THEN 1 END) AS other,
  trace_id IN (SELECT trace_id FROM packets) AS stored,
  min(t_start) AS first_start, count(DISTINCT taxonomy) AS taxonomies
FROM u GROUP BY trace_id
"""

_LIST = "list_transform(coalesce(string_split({c}, ','), []), lambda x: {f})"

_FRAMES = f"""
p AS (SELECT row_number() OVER () AS frame, trace_id, {R.epoch_us('timestamp')} AS us,
             {_LIST.format(c='ip_src', f=R.trim_ws('x'))} AS srcs,
             {_LIST.format(c='ip_dst', f=R.trim_ws('x'))} AS dsts,
             list_concat({_LIST.format(c='tcp_srcport', f=R.dec('x'))}, {_LIST.format(c='udp_srcport', f=R.dec('x'))}) AS sports,
             list_concat({_LIST.format(c='tcp_dstport', f=R.dec('x'))}, {_LIST.format(c='udp_dstport', f=R.dec('x'))}) AS dports,
             coalesce(list_sum(list_transform(string_split(frame_len, ','), lambda x: coalesce({R.dec('x')}, 0.0))), 0.0) AS b
           FROM packets),"""

_MATCHES = """p.trace_id = a.trace_id AND a.t_end >= a.t_start AND p.us IS NOT NULL
        AND p.us >= epoch_us(a.t_start) AND p.us <= epoch_us(a.t_end)
        AND (a.src_ip IS NULL OR list_contains(p.srcs, a.src_ip))
        AND (a.dst_ip IS NULL OR list_contains(p.dsts, a.dst_ip))
        AND (a.src_port IS NULL OR list_contains(p.sports, CAST(a.src_port AS DOUBLE)))
        AND (a.dst_port IS NULL OR list_contains(p.dports, CAST(a.dst_port AS DOUBLE)))"""

ANOMALY_PACKET_MATCH_SQL = f"""
WITH {_FRAMES}
a AS (SELECT * FROM anomaly_labels WHERE trace_id IN (SELECT trace_id FROM packets)),
m AS (SELECT a.anomaly_id, a.trace_id, count(p.us) AS frames, sum(p.b) AS bytes
      FROM a LEFT JOIN p ON {_MATCHES}
      GROUP BY a.anomaly_id, a.trace_id)
SELECT anomaly_id, trace_id, frames, coalesce(bytes, 0.0) AS bytes FROM m
"""

ANOMALOUS_TRAFFIC_SHARE_SQL = f"""
WITH {_FRAMES}
s AS (SELECT p.frame, min(list_position(['anomalous', 'suspicious', 'notice'], a.label)) AS strength
      FROM anomaly_labels a JOIN p ON {_MATCHES} GROUP BY p.frame)
SELECT trace_id, coalesce(['anomalous', 'suspicious', 'notice'][strength], 'none') AS label, count(*) AS frames,
  sum(b) AS bytes, count(*) / sum(count(*)) OVER (PARTITION BY trace_id) AS share
FROM p LEFT JOIN s USING (frame) GROUP BY trace_id, strength
"""
