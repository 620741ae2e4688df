"""A small invented trace that several tests share."""

from __future__ import annotations

from tracefold.schema import EXPORT_FIELDS, PACKET_SCHEMA

# Ten frames of a small invented trace: TCP handshake, TCP over IPv6, DNS,
# an ICMP error quoting a UDP datagram, TCP inside GRE, a non-IP frame, ping.
GOLDEN_LINES = """\
1.0|74|6|60|64|4|80|40000|0x0002|0|0|0|0|0|0|1|0|0|29200|||10.0.0.1|192.0.2.1
1.1|74|6|60|52|4|40000|80|0x0012|1|0|0|0|0|0|1|0|0|28960|||192.0.2.1|10.0.0.1
1.2|1514|6|1500|64|4|80|40000|0x0018|1|0|0|0|0|1|0|0|1448|229|||10.0.0.1|192.0.2.1
1.3|86||||6|443|50000|0x0011|1|0|1|0|0|0|0|0|0|229||||
1.4|80|17|66|128|4||||||||||||||5353|53|9.0.0.1|192.0.2.53
1.5|120|17|106|60|4||||||||||||||53|5353|192.0.2.53|9.0.0.1
1.6|70|1,17|56,66|250,1|4,4||||||||||||||5353|53|198.51.100.1,9.0.0.1|9.0.0.1,192.0.2.53
1.7|98|47,6|84,60|255,63|4,4|443|50001|0x00c2|0|1|0|1|0|0|1|0|0|65535|||203.0.113.1,10.0.0.2|203.0.113.2,192.0.2.1
1.8|60|||||||||||||||||||||
1.9|98|1|84|64|4||||||||||||||||10.0.0.2|198.51.100.1"""

GOLDEN_TRACE = "201701011400"


def golden_rows(trace_id: str = GOLDEN_TRACE, lines: str = GOLDEN_LINES) -> list[tuple]:
    rows = []
    for line in lines.splitlines():
        cells = line.split("|")
        assert len(cells) == len(EXPORT_FIELDS), line
        rows.append((trace_id, trace_id[:8], *cells))
    return rows


def packets_df(spark, rows):
    return spark.createDataFrame(rows, PACKET_SCHEMA)
