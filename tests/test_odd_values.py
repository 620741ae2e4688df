"""Odd cells leave a query's other results alone."""

from __future__ import annotations

from golden import golden_rows, packets_df
from pyspark.sql import functions as F

from tracefold.functions.decode import epoch_timestamp, hex_word, minute_bin
from tracefold.operators.features import trace_features
from tracefold.operators.reports import duplicate_frames


def test_port_beyond_an_int(spark):
    # Made up: one trace whose only destination port has ten digits.
    rows = golden_rows() + [("odd", "odd", *("9999999999" if f == 6 else "1" for f in range(23)))]
    got = {r["trace_id"]: r for r in trace_features(packets_df(spark, rows)).collect()}
    alone = trace_features(packets_df(spark, golden_rows())).first()
    assert got[alone["trace_id"]] == alone
    assert len(got) == 2


def test_times_in_microseconds_and_line_ends(spark):
    df = spark.createDataFrame([("1552953600000000", "12\r"), ("1552953600.5", "12\n"), ("60", "12")], "t string, f string")
    got = df.select(epoch_timestamp("t").isNull(), minute_bin("t").isNull(), hex_word(F.col("f"))).collect()
    assert [tuple(r) for r in got] == [(True, True, None), (False, False, None), (False, False, 18)]


def test_repeated_frames_are_told_apart_exactly(spark):
    # Made-up frames that differ only in an empty cell, a missing one, or where one cell ends and the next begins.
    head = ["t", "20190304", "1.0", "60"]
    cells = [["", None], [None, ""], [None, None], ["-", None], ["ab", "c"], ["a", "bc"], ["a", "bc"]]
    frames = duplicate_frames(packets_df(spark, [(*head, *[""] * 19, *pair) for pair in cells]))
    assert [tuple(r) for r in frames.collect()] == [("t", 7, 6, 1, 2)]
    # Only digests are grouped, whatever the width of a frame.
    counted = frames._jdf.queryExecution().optimizedPlan().toString().split("Project")[0]
    assert "Aggregate" in counted and "ip_ttl" not in counted
