"""Flows split at pauses, whatever slots their frames fall into."""

from __future__ import annotations

from golden import packets_df
from tracefold.operators.flows import flow_records
from tracefold.schema import PACKET_SCHEMA


def test_flow_ends_only_after_a_longer_pause(spark):
    times = ["59.5", "60.5", "120.5", "180.500001", "x", None, "1552953600000000"]
    cells = {"ip_proto": "17", "ip_src": "10.0.0.1", "ip_dst": "10.0.0.2\r", "udp_srcport": "53", "udp_dstport": "5353",
             "frame_len": "40,60", "tcp_flags": ""}
    names = packets_df(spark, []).columns
    rows = [tuple({**cells, "trace_id": "t", "trace_day": "d", "timestamp": t}.get(n) for n in names) for t in times]
    flows = flow_records(spark.createDataFrame(rows, PACKET_SCHEMA)).orderBy("start_at").collect()
    assert [(r["frames"], r["bytes"], r["flags"], r["dst"]) for r in flows] == [
        (3, 300.0, None, "10.0.0.2"), (1, 100.0, None, "10.0.0.2")]
