"""Streaming jobs: drained results equal batch results, and restarts do not double count."""

from __future__ import annotations

import datetime as dt

from golden import GOLDEN_LINES
from tracefold.session import join_path
from tracefold.streaming import jobs as S

GOOD = [line.replace("|", "\t") for line in GOLDEN_LINES.splitlines()]


def line_at(ts: str, src: str = "10.0.0.1", length: str = "100") -> str:
    cells = GOOD[0].split("\t")
    cells[0], cells[1], cells[21] = ts, length, src
    return "\t".join(cells)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def m(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_minute_volume_restart_and_late_lines(spark, scratch):
    # Made-up capture lines: minute 0 and 1, then a line 20 minutes late in a later wave.
    wave1 = [("a.txt", 1, line_at("60.5")), ("a.txt", 2, line_at("61.0", length="60,70")),
             ("b.txt", 1, line_at("130.0")), ("b.txt", 2, "\t".join(["x"] * 22))]
    wave2 = [("a.txt", 3, line_at("1300.0")), ("a.txt", 4, line_at("59.999999")), ("a.txt", 5, line_at("bad"))]
    source, sink, ckpt = join_path(scratch, "src"), join_path(scratch, "sink"), join_path(scratch, "ckpt")
    lines_df(spark, wave1).repartition(2).write.mode("append").parquet(source)
    S.stream_minute_volume(spark, source, sink, ckpt)
    first = {(r[0], r[1]): (r[2], r[3]) for r in S.minute_volume(spark, sink).collect()}
    lines_df(spark, wave2).write.mode("append").parquet(source)
    S.stream_minute_volume(spark, source, sink, ckpt)
    S.stream_minute_volume(spark, source, sink, ckpt)  # nothing new: no change
    got = {(r[0], r[1].replace(tzinfo=None) if r[1].tzinfo else r[1]): (r[2], r[3])
           for r in S.minute_volume(spark, sink).collect()}
    assert len(first) == 2
    assert got == {("a.txt", m(60)): (2, 230.0), ("b.txt", m(120)): (1, 100.0),
                   ("a.txt", m(1260)): (1, 100.0), ("a.txt", m(0)): (1, 100.0)}


def test_top_sources_windows(spark, scratch):
    rows = [("a.txt", i, line_at(str(60 * i + 1), src=s)) for i, s in
            enumerate(["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3,10.0.0.1", " 10.0.0.2"])]
    source, sink, ckpt = join_path(scratch, "src"), join_path(scratch, "sink"), join_path(scratch, "ckpt")
    lines_df(spark, rows).write.parquet(source)
    S.stream_top_sources(spark, source, sink, ckpt)
    out = S.top_sources(spark, sink).collect()
    by_window = {}
    for r in out:
        by_window.setdefault(int(r["window_start"].timestamp()), []).append((r["rank"], r["src"], r["tokens"]))
    # The window starting at minute 0 covers minutes 0..4: 10.0.0.1 three times, 10.0.0.2 twice.
    assert sorted(by_window[0]) == [(1, "10.0.0.1", 3), (2, "10.0.0.2", 2), (3, "10.0.0.3", 1)]
    assert sorted(by_window[-240]) == [(1, "10.0.0.1", 1)]


def test_features_emitted_once_capture_is_complete(spark, scratch):
    from tracefold.operators.features import trace_features
    from tracefold.sources import store
    from tracefold.sources.landing import parsed_packets

    good = [("201701011400.txt", i + 1, line) for i, line in enumerate(GOOD)]
    bad = [("201701011415.txt", 1, GOOD[0]), ("201701011415.txt", 2, "\t".join(["x"] * 3))]
    rows = good + bad
    listing = spark.createDataFrame(
        [(name, sum(len(r[2]) + 1 for r in rows if r[0] == name), dt.datetime(2017, 1, 1)) for name in
         ("201701011400.txt", "201701011415.txt")], "file_name string, size_bytes long, modified_at timestamp")
    source, work = join_path(scratch, "src"), join_path(scratch, "work")
    feats, ckpt = join_path(scratch, "features"), join_path(scratch, "ckpt")
    first, second = good[:4] + bad, good[4:]
    lines_df(spark, first).write.mode("append").parquet(source)
    S.stream_trace_features(spark, source, listing, work, feats, ckpt)
    assert store.read_features(spark, feats).count() == 0  # the good capture is not complete yet
    lines_df(spark, second).write.mode("append").parquet(source)
    S.stream_trace_features(spark, source, listing, work, feats, ckpt)
    got = store.read_features(spark, feats).collect()
    want = trace_features(parsed_packets(lines_df(spark, good))).collect()
    assert [r["trace_id"] for r in got] == ["201701011400.txt"]
    assert got[0].asDict() == want[0].asDict()


def test_each_syn_alert_is_written_once(spark, scratch):
    from tracefold.schema import EXPORT_FIELDS, PACKET_SCHEMA
    from tracefold.session import join_path

    source, sink, checkpoint = (join_path(scratch, p) for p in ("packets", "sink", "checkpoint"))

    def land(dst, sources):
        cells = dict.fromkeys(EXPORT_FIELDS, "") | {"timestamp": "1551657601.5", "ip_proto": "6", "tcp_flags": "0x0002", "ip_dst": dst}
        rows = [("201903040000.txt", "20190304", *(cells | {"ip_src": f"10.0.0.{s}"}).values()) for s in sources]
        spark.createDataFrame(rows, PACKET_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def alerts():
        S.stream_syn_alerts(spark, source, sink, checkpoint, min_syns=5)
        written = S.read_batches(spark, join_path(sink, "alerts"), S.SYN_ALERTS)
        return (sorted((r["dst"], r["syns"]) for r in written.collect()),
                sorted((r["dst"], r["syns"], r["sources"]) for r in S.syn_alerts(spark, sink).collect()))

    land("10.1.0.1", range(3))
    assert alerts() == ([], [])
    # Late rows bring the first address to six attempts; the second never has enough.
    land("10.1.0.1", range(2, 5))
    land("10.1.0.2", range(4))
    assert alerts() == ([("10.1.0.1", 6)], [("10.1.0.1", 6, 5)])
    # Started again with more rows, the stream counts them and repeats no alert.
    land("10.1.0.1", [9])
    assert alerts() == ([("10.1.0.1", 6)], [("10.1.0.1", 7, 6)])
