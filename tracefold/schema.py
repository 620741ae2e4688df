"""Field specification for packet-header exports and the per-trace feature row.

One list of fields drives both the packet schema and the 117-column feature
layout, so the computation and the stored schema cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 23 cells of one exported frame, in file order.
EXPORT_FIELDS = (
    "timestamp", "frame_len", "ip_proto", "ip_len", "ip_ttl", "ip_version",
    "tcp_dstport", "tcp_srcport", "tcp_flags", "tcp_flags_ack", "tcp_flags_cwr",
    "tcp_flags_fin", "tcp_flags_ecn", "tcp_flags_ns", "tcp_flags_push",
    "tcp_flags_syn", "tcp_flags_urg", "tcp_len", "tcp_winsize", "udp_srcport",
    "udp_dstport", "ip_src", "ip_dst",
)

KEY_COLUMNS = ("trace_id", "trace_day")

# Every field except the capture time is analysed.
ANALYZED_FIELDS = EXPORT_FIELDS[1:]

# Fields that get the seven-statistic distribution profile, in feature order.
PROFILED_FIELDS = (
    "frame_len", "ip_proto", "ip_len", "ip_ttl", "tcp_dstport", "tcp_srcport",
    "tcp_len", "tcp_winsize", "udp_dstport", "udp_srcport", "tcp_flags",
)

# Fields whose distinct values are counted, in feature order.
DISTINCT_FIELDS = (
    "ip_proto", "tcp_dstport", "tcp_srcport", "udp_dstport", "udp_srcport",
    "ip_src", "ip_dst", "tcp_flags",
)

PORT_FIELDS = ("tcp_dstport", "tcp_srcport", "udp_dstport", "udp_srcport")
ADDRESS_FIELDS = ("ip_src", "ip_dst")
MOST_USED_FIELDS = PORT_FIELDS + ADDRESS_FIELDS

# The eight TCP flag bit columns (there is no RST column in the export).
FLAG_FIELDS = (
    "tcp_flags_ack", "tcp_flags_cwr", "tcp_flags_fin", "tcp_flags_ecn",
    "tcp_flags_ns", "tcp_flags_push", "tcp_flags_syn", "tcp_flags_urg",
)

# Protocol mix features: name and IP protocol number.
PROTOCOLS = (("icmp", 1), ("tcp", 6), ("udp", 17), ("gre", 47))

# Percent ranks of the percentile profile.
PERCENTILES = (1, 2, 5, 10, 15, 20, 25, 50, 75, 90, 95, 97, 99)

HEX_FIELDS = ("tcp_flags",)
TEXT_FIELDS = ("ip_version",)

PARTIAL_SUFFIX = "._COPYING_"

PACKET_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in KEY_COLUMNS]
    + [StructField(c, StringType(), True) for c in EXPORT_FIELDS]
)

LEDGER_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("trace_id", StringType(), False),
    StructField("stage", StringType(), False),
    StructField("status", StringType(), False),
    StructField("detail", StringType(), True),
    StructField("logged_at", TimestampType(), False),
])


def profile_columns(field: str) -> list[str]:
    return [
        f"min_{field}", f"max_{field}", f"avg_{field}", f"var_{field}",
        f"stdev_{field}", f"percentiles_{field}", f"entropy_{field}",
    ]


def _feature_fields() -> list[StructField]:
    d, i, b = DoubleType(), LongType(), LongType()
    out = [StructField("vol", d), StructField("num_pkts", i)]
    for f in PROFILED_FIELDS:
        for name in profile_columns(f):
            t = ArrayType(DoubleType(), True) if name.startswith("percentiles_") else d
            out.append(StructField(name, t))
    out += [StructField("frac_ipv4", d), StructField("frac_ipv6", d)]
    out += [StructField(f"num_{f}", i) for f in DISTINCT_FIELDS]
    for f in PORT_FIELDS:
        out += [StructField(f"most_used_{f}", IntegerType()), StructField(f"frac_most_used_{f}", d)]
    for f in ADDRESS_FIELDS:
        out += [StructField(f"most_used_{f}", b), StructField(f"frac_most_used_{f}", d)]
    out += [StructField(f"frac_{f}", d) for f in FLAG_FIELDS]
    for name, _ in PROTOCOLS:
        out += [StructField(f"num_{name}_pkts", i), StructField(f"frac_{name}_pkts", d)]
    return out


FEATURE_FIELDS = _feature_fields()
assert len(FEATURE_FIELDS) == 117

FEATURE_SCHEMA = StructType(
    [StructField("trace_id", StringType(), True), StructField("trace_day", StringType(), True)]
    + FEATURE_FIELDS
)
