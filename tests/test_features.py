from __future__ import annotations

import math

import pytest

from golden import GOLDEN_LINES, golden_rows, packets_df
from tracefold.operators import features as FT
from tracefold.operators import profile as PR
from tracefold.schema import FEATURE_SCHEMA, PROFILED_FIELDS

# Expected profile of the golden trace: n, min, max, avg, var, stdev, entropy, percentiles.
PROFILE = {
    "frame_len": (10, 60, 1514, 227.4, 184194.44, 429.178797, 0.973976, [60, 60, 60, 60, 70, 70, 74, 80, 98, 120, 1514, 1514, 1514]),
    "ip_proto": (10, 1, 47, 12.4, 168.44, 12.978444, 0.92322, [1, 1, 1, 1, 1, 1, 6, 6, 17, 17, 47, 47, 47]),
    "ip_len": (10, 56, 1500, 214.2, 183917.96, 428.856573, 0.946412, [56, 56, 56, 56, 60, 60, 60, 66, 84, 106, 1500, 1500, 1500]),
    "ip_ttl": (10, 1, 255, 100.1, 6627.09, 81.406941, 0.948813, [1, 1, 1, 1, 52, 52, 60, 64, 128, 250, 255, 255, 255]),
    "tcp_dstport": (5, 80, 40000, 8209.2, 252690094.96, 15896.228954, 0.96023, [80, 80, 80, 80, 80, 80, 80, 443, 443, 40000, 40000, 40000, 40000]),
    "tcp_srcport": (5, 80, 50001, 36016.2, 342854617.76, 18516.33381, 0.960964, [80, 80, 80, 80, 80, 80, 40000, 40000, 50000, 50001, 50001, 50001, 50001]),
    "tcp_len": (5, 0, 1448, 289.6, 335472.64, 579.2, 0.721928, [0, 0, 0, 0, 0, 0, 0, 0, 0, 1448, 1448, 1448, 1448]),
    "tcp_winsize": (5, 229, 65535, 24830.6, 580693845.04, 24097.590026, 0.960964, [229, 229, 229, 229, 229, 229, 229, 28960, 29200, 65535, 65535, 65535, 65535]),
    "udp_dstport": (3, 53, 5353, 1819.666667, 6242222.222222, 2498.44396, 0.918296, [53, 53, 53, 53, 53, 53, 53, 53, 5353, 5353, 5353, 5353, 5353]),
    "udp_srcport": (3, 53, 5353, 3586.333333, 6242222.222222, 2498.44396, 0.918296, [53, 53, 53, 53, 53, 53, 53, 5353, 5353, 5353, 5353, 5353, 5353]),
    "tcp_flags": (5, 2, 194, 51, 5164.8, 71.866543, 1, [2, 2, 2, 2, 2, 2, 17, 18, 24, 194, 194, 194, 194]),
}

SCALARS = {
    "vol": 2274, "num_pkts": 10, "frac_ipv4": 0.833333, "frac_ipv6": 0.083333,
    "num_ip_proto": 4, "num_tcp_dstport": 3, "num_tcp_srcport": 4, "num_udp_dstport": 2,
    "num_udp_srcport": 2, "num_ip_src": 8, "num_ip_dst": 7, "num_tcp_flags": 5,
    "most_used_tcp_dstport": 443, "frac_most_used_tcp_dstport": 0.4,
    "most_used_tcp_srcport": 40000, "frac_most_used_tcp_srcport": 0.4,
    "most_used_udp_dstport": 53, "frac_most_used_udp_dstport": 0.666667,
    "most_used_udp_srcport": 5353, "frac_most_used_udp_srcport": 0.666667,
    "most_used_ip_src": 167772162, "frac_most_used_ip_src": 0.166667,
    "most_used_ip_dst": 3221225985, "frac_most_used_ip_dst": 0.3,
    "frac_tcp_flags_ack": 0.75, "frac_tcp_flags_cwr": 0.25, "frac_tcp_flags_fin": 0.25,
    "frac_tcp_flags_ecn": 0.25, "frac_tcp_flags_ns": 0.0, "frac_tcp_flags_push": 0.25,
    "frac_tcp_flags_syn": 0.75, "frac_tcp_flags_urg": 0.0,
    "num_icmp_pkts": 2, "frac_icmp_pkts": 0.2, "num_tcp_pkts": 4, "frac_tcp_pkts": 0.4,
    "num_udp_pkts": 3, "frac_udp_pkts": 0.3, "num_gre_pkts": 1, "frac_gre_pkts": 0.1,
}


def close(a, b, rel=1e-6, abs_=1e-5):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)


def edited(lines=GOLDEN_LINES, drop=(), keep=None, edit=None):
    out = []
    for i, line in enumerate(lines.splitlines()):
        if i in drop or (keep is not None and i not in keep):
            continue
        cells = line.split("|")
        if edit:
            cells = edit(i, cells)
        out.append("|".join(cells))
    return "\n".join(out)


def features_of(spark, lines=GOLDEN_LINES, trace="201701011400"):
    rows = FT.trace_features(packets_df(spark, golden_rows(trace, lines))).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_feature_layout(golden):
    df = FT.trace_features(golden)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        (f.name, f.dataType.simpleString()) for f in FEATURE_SCHEMA]
    assert len(df.columns) == 119


def test_golden_features(spark):
    row = features_of(spark)
    assert row["trace_id"] == "201701011400" and row["trace_day"] == "20170101"
    for k, v in SCALARS.items():
        assert close(row[k], v), (k, row[k], v)
    for f, (n, mn, mx, avg, var, sd, ent, pct) in PROFILE.items():
        assert close(row[f"min_{f}"], mn) and close(row[f"max_{f}"], mx), f
        assert close(row[f"avg_{f}"], avg), (f, row[f"avg_{f}"])
        assert close(row[f"var_{f}"], var), (f, row[f"var_{f}"])
        assert close(row[f"stdev_{f}"], sd), f
        assert close(row[f"entropy_{f}"], ent), (f, row[f"entropy_{f}"])
        assert [float(x) for x in row[f"percentiles_{f}"]] == [float(x) for x in pct], f


def test_profile_matches_features(golden):
    rows = {r["field"]: r for r in PR.field_profile(golden).collect()}
    assert set(rows) == set(PROFILED_FIELDS)
    for f, (n, mn, mx, avg, var, sd, ent, pct) in PROFILE.items():
        r = rows[f]
        assert r["n"] == n and close(r["var_value"], var) and close(r["entropy"], ent)
        assert [float(x) for x in r["percentiles"]] == [float(x) for x in pct]


def test_constant_field(spark):
    def ed(i, c):
        if c[20]:
            c[20] = ",".join("53" for _ in c[20].split(","))
        return c
    row = features_of(spark, edited(edit=ed))
    assert row["entropy_udp_dstport"] == 0.0 and row["var_udp_dstport"] == 0.0


def test_no_gre_no_ipv6(spark):
    row = features_of(spark, edited(drop={7}))
    assert row["num_gre_pkts"] == 0 and row["frac_gre_pkts"] == 0.0
    row = features_of(spark, edited(drop={3}))
    assert row["frac_ipv6"] == 0.0


def test_no_udp(spark):
    row = features_of(spark, edited(drop={4, 5, 6}))
    for f in ("udp_dstport", "udp_srcport"):
        assert row[f"min_{f}"] is None and row[f"percentiles_{f}"] is None and row[f"entropy_{f}"] is None
        assert row[f"most_used_{f}"] is None and row[f"frac_most_used_{f}"] is None
        assert row[f"num_{f}"] == 0


def test_no_tcp(spark):
    row = features_of(spark, edited(keep={4, 5, 6}))
    for f in ("ack", "cwr", "fin", "ecn", "ns", "push", "syn", "urg"):
        assert row[f"frac_tcp_flags_{f}"] is None


def test_multi_valued_length(spark):
    def ed(i, c):
        if i == 8:
            c[1] = "60,70"
        return c
    row = features_of(spark, edited(edit=ed))
    assert row["vol"] == 2274 + 70 and row["num_pkts"] == 9


def test_hex_spellings_and_bad_tokens(spark):
    # Edits made up for the test: three hex spellings of one word, and broken tokens.
    spellings = {0: "0x12", 1: "12", 2: "0x00000012"}

    def ed(i, c):
        if i in spellings:
            c[8] = spellings[i]
        if i == 3:
            c[8] = "zz"
        if i == 4:
            c[4] = "abc"
        if i == 5:
            c[4] = "NaN"
        return c
    row = features_of(spark, edited(edit=ed))
    assert row["min_tcp_flags"] == 18 and row["num_tcp_flags"] == 2  # 18 and 194
    assert row["min_ip_ttl"] == 1  # bad TTL tokens dropped, never read as 0


def test_address_range(spark):
    # Address edge cases made up for the test.
    addrs = {0: "0.0.0.0", 1: "255.255.255.255", 2: "1.2.3", 4: "300.1.1.1", 5: "::1"}

    def ed(i, c):
        if i in addrs:
            c[21] = addrs[i]
        return c
    df = FT.most_used_addresses(packets_df(spark, golden_rows("201701011400", edited(edit=ed))))
    row = {r["field"]: r for r in df.collect()}["ip_src"]
    # 10.0.0.2 (twice) and 255.255.255.255 / 0.0.0.0 (once each) decode; 10.0.0.2 wins.
    assert row["address"] == 167772162


def test_same_day_two_traces(spark):
    rows = golden_rows("201701011400") + golden_rows("201701011415")
    out = FT.trace_features(packets_df(spark, rows)).select("trace_id", "trace_day").collect()
    assert sorted((r[0], r[1]) for r in out) == [("201701011400", "20170101"), ("201701011415", "20170101")]


def test_row_order_and_partitions_do_not_matter(spark):
    rows = golden_rows("t1") + golden_rows("t2", edited(drop={0, 1}))
    a = FT.trace_features(packets_df(spark, rows)).orderBy("trace_id").collect()
    b = FT.trace_features(packets_df(spark, list(reversed(rows))).repartition(5)).orderBy("trace_id").collect()
    single = FT.trace_features(packets_df(spark, golden_rows("t2", edited(drop={0, 1})))).collect()
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float):
                assert close(x[k], y[k]), k
            else:
                assert x[k] == y[k], k
    assert close(a[1]["var_frame_len"], single[0]["var_frame_len"])


@pytest.mark.parametrize("fn", [FT.trace_volume, FT.protocol_mix, FT.ip_version_shares, FT.tcp_flag_shares, FT.distinct_counts])
def test_slices_agree_with_features(golden, fn):
    full = FT.trace_features(golden).collect()[0].asDict()
    part = fn(golden).collect()[0].asDict()
    for k, v in part.items():
        if k != "trace_id":
            assert close(v, full[k]) if isinstance(v, float) else v == full[k], k
