"""Per-trace traffic features.

``trace_features`` reduces every trace to one row of 117 features in one plan:
scan, flatten, count tokens, decode distinct tokens, window per distribution,
then one aggregation per trace. The smaller per-trace queries in this module
are slices of the same plan over fewer fields, so they read fewer columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.operators import stats as S
from tracefold.operators.frequency import DAY_FIELD, PACKET_FIELD, value_frequencies
from tracefold.schema import (
    ADDRESS_FIELDS,
    ANALYZED_FIELDS,
    DISTINCT_FIELDS,
    FEATURE_SCHEMA,
    FLAG_FIELDS,
    PORT_FIELDS,
    PERCENTILES,
    PROFILED_FIELDS,
    PROTOCOLS,
)


def is_field(name: str) -> Column:
    return F.col("field") == name


def per_field(packets: DataFrame, fields: Sequence[str], *, packets_count: bool = False,
              day: bool = False, keep_null_cells: bool = True, windows: bool = True) -> DataFrame:
    """One row per trace: trace_id plus one summary struct column per field.

    Summaries are computed per (trace, field) with field-independent
    aggregates, then folded into one row per trace with one aggregate per
    field, which keeps both the plan and the per-row work small.
    """
    w, fs = value_frequencies(packets, fields, ("trace_id",), keep_null_cells=keep_null_cells,
                              with_packet_count=packets_count, with_day=day, windows=windows)
    summ = S.field_summaries(w, fs).selectExpr(
        "trace_id", "fid", "day",
        "named_struct({}) AS s".format(", ".join(
            [f"'{c}', {c}" for c in S.SUMMARY_COLUMNS]
            + ["'percentiles', CASE WHEN n > 0 THEN array({}) END".format(", ".join(f"p{p}" for p in PERCENTILES))])))
    names = list(fields) + ([PACKET_FIELD] if packets_count else [])
    folds = [F.expr(f"max(CASE WHEN fid = {fs.code(f)} THEN s END) AS `{f}`") for f in names]
    if day:
        folds.append(F.expr(f"min(CASE WHEN fid = {fs.code(DAY_FIELD)} THEN day END) AS trace_day"))
    return summ.groupBy("trace_id").agg(*folds)


# ---------------------------------------------------------------- feature groups
# Each returns SQL expressions over the one-row-per-trace frame of ``per_field``.

def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} != 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def _volume_cols() -> list[str]:
    return [
        "frame_len.vsum AS vol",
        f"CAST(coalesce(`{PACKET_FIELD}`.n, 0) AS BIGINT) AS num_pkts",
    ]


def _profile_cols(f: str) -> list[str]:
    return [
        f"{f}.vmin AS min_{f}",
        f"{f}.vmax AS max_{f}",
        f"{f}.vsum / {f}.n AS avg_{f}",
        f"{f}.var AS var_{f}",
        f"sqrt({f}.var) AS stdev_{f}",
        f"{f}.percentiles AS percentiles_{f}",
        f"{f}.entropy AS entropy_{f}",
    ]


def _version_cols() -> list[str]:
    return [
        _ratio("ip_version.text_4", "ip_version.text_n") + " AS frac_ipv4",
        _ratio("ip_version.text_6", "ip_version.text_n") + " AS frac_ipv6",
    ]


def _distinct_cols(fields: Sequence[str] = DISTINCT_FIELDS) -> list[str]:
    out = []
    for f in fields:
        stat = "text_k" if f in ADDRESS_FIELDS else "k"
        out.append(f"CAST(coalesce({f}.{stat}, 0) AS BIGINT) AS num_{f}")
    return out


def _port_mode_cols(f: str, port_name: str = "most_used_{f}", share_name: str = "frac_most_used_{f}") -> list[str]:
    return [
        f"TRY_CAST({f}.mode_value AS INT) AS {port_name.format(f=f)}",
        _ratio(f"{f}.mode_cnt", f"{f}.n") + f" AS {share_name.format(f=f)}",
    ]


def _address_mode_cols(f: str, addr_name: str = "most_used_{f}", share_name: str = "frac_most_used_{f}") -> list[str]:
    # Source shares count empty tokens in the denominator, destination shares do not.
    den = f"{f}.text_n_nonempty" if f == "ip_dst" else f"{f}.text_n"
    return [
        f"{f}.addr_value AS {addr_name.format(f=f)}",
        _ratio(f"{f}.addr_cnt", den) + f" AS {share_name.format(f=f)}",
    ]


def _flag_cols() -> list[str]:
    return [_ratio(f"coalesce({f}.eq_1, 0)", "ip_proto.eq_6") + f" AS frac_{f}" for f in FLAG_FIELDS]


def _protocol_cols() -> list[str]:
    pkts = f"coalesce(`{PACKET_FIELD}`.n, 0)"
    out = []
    for name, code in PROTOCOLS:
        n = f"CAST(coalesce(ip_proto.eq_{code}, 0) AS BIGINT)"
        out += [f"{n} AS num_{name}_pkts", _ratio(n, pkts) + f" AS frac_{name}_pkts"]
    return out


# ---------------------------------------------------------------- queries

def trace_features(packets: DataFrame) -> DataFrame:
    """One row per trace: trace_id, trace_day and the 117 features in fixed order."""
    wide = per_field(packets, ANALYZED_FIELDS, packets_count=True, day=True, keep_null_cells=False)
    cols = ["trace_day"]
    cols += _volume_cols()
    for f in PROFILED_FIELDS:
        cols += _profile_cols(f)
    cols += _version_cols()
    cols += _distinct_cols()
    for f in PORT_FIELDS:
        cols += _port_mode_cols(f)
    for f in ADDRESS_FIELDS:
        cols += _address_mode_cols(f)
    cols += _flag_cols()
    cols += _protocol_cols()
    return conform_features(wide.selectExpr("trace_id", *cols))


def conform_features(df: DataFrame) -> DataFrame:
    """Names, order and types of the fixed feature layout."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in FEATURE_SCHEMA.fields])


def trace_volume(packets: DataFrame) -> DataFrame:
    """Bytes (sum of frame_len tokens) and packets (numeric whole frame_len cells) per trace."""
    return per_field(packets, ["frame_len"], packets_count=True, windows=False).selectExpr("trace_id", *_volume_cols())


def protocol_mix(packets: DataFrame) -> DataFrame:
    """ICMP, TCP, UDP and GRE token counts per trace and their shares of the packet count."""
    return per_field(packets, ["ip_proto"], packets_count=True, windows=False).selectExpr("trace_id", *_protocol_cols())


def ip_version_shares(packets: DataFrame) -> DataFrame:
    """Shares of version tokens '4' and '6', empty tokens in the denominator."""
    return per_field(packets, ["ip_version"], windows=False).selectExpr("trace_id", *_version_cols())


def tcp_flag_shares(packets: DataFrame) -> DataFrame:
    """Set bits of each TCP flag over the trace's TCP protocol token count."""
    return per_field(packets, ["ip_proto", *FLAG_FIELDS], windows=False).selectExpr("trace_id", *_flag_cols())


def distinct_counts(packets: DataFrame) -> DataFrame:
    """Distinct protocols, ports, flag words and raw address texts per trace."""
    order = ["ip_proto", *PORT_FIELDS, *ADDRESS_FIELDS, "tcp_flags"]
    return per_field(packets, DISTINCT_FIELDS, windows=False).selectExpr("trace_id", *_distinct_cols(order))


def _long_form(wide: DataFrame, fields: Sequence[str], value_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per (trace_id, field) from per-field columns named ``<col>_<field>``."""
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), *[F.col(f"{c}_{f}").alias(n) for c, n in zip(value_cols, names)])
        for f in fields
    ])
    return wide.select("trace_id", F.inline(rows))


def most_used_ports(packets: DataFrame) -> DataFrame:
    """Most frequent value of each port field and its share, ties to the largest port."""
    wide = per_field(packets, PORT_FIELDS)
    cols = []
    for f in PORT_FIELDS:
        cols += _port_mode_cols(f, "port_{f}", "share_{f}")
    return _long_form(wide.selectExpr("trace_id", *cols), PORT_FIELDS, ["port", "share"], ["port", "share"])


def most_used_addresses(packets: DataFrame) -> DataFrame:
    """Most frequent decoded source and destination address and its share."""
    wide = per_field(packets, ADDRESS_FIELDS, windows=False)
    cols = []
    for f in ADDRESS_FIELDS:
        cols += _address_mode_cols(f, "address_{f}", "share_{f}")
    return _long_form(wide.selectExpr("trace_id", *cols), ADDRESS_FIELDS, ["address", "share"], ["address", "share"])


# ---------------------------------------------------------------- reference SQL
# Plain per-token aggregates stating what the per-trace queries return.

_PKTS = f"SELECT trace_id, count(CASE WHEN {R.dec('frame_len')} IS NOT NULL THEN 1 END) AS n FROM packets GROUP BY trace_id"

TRACE_VOLUME_SQL = f"""
WITH t AS ({R.tokens('packets', 'frame_len')}),
v AS (SELECT trace_id, sum({R.dec('token')}) AS vol FROM t GROUP BY trace_id),
p AS ({_PKTS})
SELECT p.trace_id, v.vol, CAST(p.n AS BIGINT) AS num_pkts FROM p LEFT JOIN v USING (trace_id)
"""

PROTOCOL_MIX_SQL = f"""
WITH t AS ({R.tokens('packets', 'ip_proto')}),
d AS (SELECT trace_id, {R.dec('token')} AS v FROM t),
c AS (SELECT trace_id,
        count(CASE WHEN v = 1 THEN 1 END) AS icmp, count(CASE WHEN v = 6 THEN 1 END) AS tcp,
        count(CASE WHEN v = 17 THEN 1 END) AS udp, count(CASE WHEN v = 47 THEN 1 END) AS gre
      FROM d GROUP BY trace_id),
p AS ({_PKTS})
SELECT p.trace_id,
  CAST(coalesce(icmp, 0) AS BIGINT) AS num_icmp_pkts, CASE WHEN n > 0 THEN coalesce(icmp, 0) / n END AS frac_icmp_pkts,
  CAST(coalesce(tcp, 0) AS BIGINT) AS num_tcp_pkts, CASE WHEN n > 0 THEN coalesce(tcp, 0) / n END AS frac_tcp_pkts,
  CAST(coalesce(udp, 0) AS BIGINT) AS num_udp_pkts, CASE WHEN n > 0 THEN coalesce(udp, 0) / n END AS frac_udp_pkts,
  CAST(coalesce(gre, 0) AS BIGINT) AS num_gre_pkts, CASE WHEN n > 0 THEN coalesce(gre, 0) / n END AS frac_gre_pkts
FROM p LEFT JOIN c USING (trace_id)
"""

IP_VERSION_SHARES_SQL = f"""
WITH t AS ({R.tokens('packets', 'ip_version')}),
tr AS (SELECT DISTINCT trace_id FROM packets),
c AS (SELECT trace_id, count(*) AS n, count(CASE WHEN token = '4' THEN 1 END) AS v4,
        count(CASE WHEN token = '6' THEN 1 END) AS v6 FROM t GROUP BY trace_id)
SELECT tr.trace_id, CASE WHEN n > 0 THEN v4 / n END AS frac_ipv4, CASE WHEN n > 0 THEN v6 / n END AS frac_ipv6
FROM tr LEFT JOIN c USING (trace_id)
"""

_FLAGS = ("ack", "cwr", "fin", "ecn", "ns", "push", "syn", "urg")

TCP_FLAG_SHARES_SQL = f"""
WITH f AS ({R.tokens_of('packets', [f'tcp_flags_{x}' for x in _FLAGS])}),
s AS (SELECT trace_id, {', '.join(f"count(CASE WHEN field = 'tcp_flags_{x}' AND {R.dec('token')} = 1 THEN 1 END) AS {x}" for x in _FLAGS)}
      FROM f GROUP BY trace_id),
p AS ({R.tokens('packets', 'ip_proto')}),
d AS (SELECT trace_id, count(CASE WHEN {R.dec('token')} = 6 THEN 1 END) AS tcp FROM p GROUP BY trace_id),
tr AS (SELECT DISTINCT trace_id FROM packets)
SELECT tr.trace_id, {', '.join(f"CASE WHEN tcp > 0 THEN coalesce({x}, 0) / tcp END AS frac_tcp_flags_{x}" for x in _FLAGS)}
FROM tr LEFT JOIN s USING (trace_id) LEFT JOIN d USING (trace_id)
"""

_DIST_NUM = ("ip_proto", "tcp_dstport", "tcp_srcport", "udp_dstport", "udp_srcport")

DISTINCT_COUNTS_SQL = f"""
WITH t AS ({R.tokens_of('packets', [*_DIST_NUM, 'ip_src', 'ip_dst', 'tcp_flags'])}),
tr AS (SELECT DISTINCT trace_id FROM packets),
c AS (SELECT trace_id,
  {', '.join(f"count(DISTINCT CASE WHEN field = '{f}' THEN {R.dec('token')} END) AS num_{f}" for f in _DIST_NUM)},
  count(DISTINCT CASE WHEN field = 'ip_src' THEN token END) AS num_ip_src,
  count(DISTINCT CASE WHEN field = 'ip_dst' THEN token END) AS num_ip_dst,
  count(DISTINCT CASE WHEN field = 'tcp_flags' THEN {R.hexw('token')} END) AS num_tcp_flags
  FROM t GROUP BY trace_id)
SELECT tr.trace_id, {', '.join(f"CAST(coalesce(num_{f}, 0) AS BIGINT) AS num_{f}" for f in [*_DIST_NUM, 'ip_src', 'ip_dst', 'tcp_flags'])}
FROM tr LEFT JOIN c USING (trace_id)
"""

_PORTS = ("tcp_dstport", "tcp_srcport", "udp_dstport", "udp_srcport")

MOST_USED_PORTS_SQL = f"""
WITH t AS ({R.tokens_of('packets', _PORTS)}),
d AS (SELECT trace_id, field, {R.dec('token')} AS v FROM t),
n AS (SELECT trace_id, field, count(v) AS n FROM d GROUP BY ALL),
c AS (SELECT trace_id, field, v, count(*) AS c FROM d WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trace_id, field ORDER BY c DESC, v DESC) AS rk FROM c),
g AS (SELECT trace_id, field FROM (SELECT DISTINCT trace_id FROM packets) CROSS JOIN {R.values_list('field', _PORTS)})
SELECT g.trace_id, g.field, CAST(r.v AS INTEGER) AS port, r.c / n.n AS share
FROM g LEFT JOIN r ON g.trace_id = r.trace_id AND g.field = r.field AND r.rk = 1
LEFT JOIN n ON g.trace_id = n.trace_id AND g.field = n.field
"""

MOST_USED_ADDRESSES_SQL = f"""
WITH t AS ({R.tokens_of('packets', ['ip_src', 'ip_dst'])}),
d AS (SELECT trace_id, field, token, {R.ipv4('token')} AS a FROM t),
n AS (SELECT trace_id, field, count(CASE WHEN field = 'ip_src' OR token != '' THEN 1 END) AS n
      FROM d GROUP BY trace_id, field),
c AS (SELECT trace_id, field, a, count(*) AS c FROM d WHERE a IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trace_id, field ORDER BY c DESC, a DESC) AS rk FROM c),
g AS (SELECT trace_id, field FROM (SELECT DISTINCT trace_id FROM packets) CROSS JOIN {R.values_list('field', ['ip_src', 'ip_dst'])})
SELECT g.trace_id, g.field, r.a AS address, CASE WHEN r.a IS NOT NULL THEN r.c / n.n END AS share
FROM g LEFT JOIN r ON g.trace_id = r.trace_id AND g.field = r.field AND r.rk = 1
LEFT JOIN n ON g.trace_id = n.trace_id AND g.field = n.field
"""


def _trace_features_sql() -> str:
    """The 117-column row composed from the per-field statements above and in profile.py."""
    from tracefold.operators import profile

    ctes = {
        "v": TRACE_VOLUME_SQL, "p": PROTOCOL_MIX_SQL, "iv": IP_VERSION_SHARES_SQL, "fl": TCP_FLAG_SHARES_SQL,
        "dc": DISTINCT_COUNTS_SQL, "mp": MOST_USED_PORTS_SQL, "ma": MOST_USED_ADDRESSES_SQL,
        "m": profile.FIELD_MOMENTS_SQL, "pc": profile.FIELD_PERCENTILES_SQL, "e": profile.FIELD_ENTROPY_SQL,
    }
    parts = [f"{name} AS ({sql})" for name, sql in ctes.items()]
    parts.append("pl AS (SELECT trace_id, field, CASE WHEN count(value) > 0 THEN list(value ORDER BY pct) END "
                 "AS percentiles FROM pc GROUP BY trace_id, field)")
    parts.append("prof AS (SELECT m.*, pl.percentiles, e.entropy FROM m JOIN pl USING (trace_id, field) "
                 "JOIN e USING (trace_id, field))")
    parts.append("day AS (SELECT trace_id, min(trace_day) AS trace_day FROM packets GROUP BY trace_id)")
    joins, cols = [], ["day.trace_id", "day.trace_day", "v.vol", "v.num_pkts"]
    for i, f in enumerate(PROFILED_FIELDS):
        a = f"f{i}"
        joins.append(f"JOIN (SELECT * FROM prof WHERE field = '{f}') {a} ON {a}.trace_id = day.trace_id")
        cols += [f"{a}.min_value AS min_{f}", f"{a}.max_value AS max_{f}", f"{a}.avg_value AS avg_{f}",
                 f"{a}.var_value AS var_{f}", f"{a}.stdev_value AS stdev_{f}",
                 f"{a}.percentiles AS percentiles_{f}", f"{a}.entropy AS entropy_{f}"]
    cols += ["iv.frac_ipv4", "iv.frac_ipv6"]
    cols += [f"dc.num_{f}" for f in DISTINCT_FIELDS]
    for i, f in enumerate(PORT_FIELDS):
        a = f"u{i}"
        joins.append(f"JOIN (SELECT * FROM mp WHERE field = '{f}') {a} ON {a}.trace_id = day.trace_id")
        cols += [f"{a}.port AS most_used_{f}", f"{a}.share AS frac_most_used_{f}"]
    for i, f in enumerate(ADDRESS_FIELDS):
        a = f"w{i}"
        joins.append(f"JOIN (SELECT * FROM ma WHERE field = '{f}') {a} ON {a}.trace_id = day.trace_id")
        cols += [f"{a}.address AS most_used_{f}", f"{a}.share AS frac_most_used_{f}"]
    cols += [f"fl.frac_{f}" for f in FLAG_FIELDS]
    for name, _ in PROTOCOLS:
        cols += [f"p.num_{name}_pkts", f"p.frac_{name}_pkts"]
    base = ["JOIN v ON v.trace_id = day.trace_id", "JOIN p ON p.trace_id = day.trace_id",
            "JOIN iv ON iv.trace_id = day.trace_id", "JOIN fl ON fl.trace_id = day.trace_id",
            "JOIN dc ON dc.trace_id = day.trace_id"]
    return ("WITH " + ",\n".join(parts) + "\nSELECT " + ", ".join(cols) + "\nFROM day "
            + "\n".join(base + joins))


TRACE_FEATURES_SQL = _trace_features_sql()
