from __future__ import annotations

import random

from tracefold.operators.ranking import global_position


def test_positions_match_sorted_order(spark):
    draw = random.Random(3)
    keys = [f"201903{i % 31:02d}{draw.randint(0, 10**6):07d}_{i}.txt" for i in range(12_000)]
    df = spark.createDataFrame([(k, i, "x" * 50) for i, k in enumerate(keys)], "trace_id string, n int, more string")
    got = [(r["position"], r["trace_id"]) for r in global_position(df.repartition(7), "trace_id").collect()]
    assert sorted(got) == list(enumerate(sorted(keys), 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "trace_id string")
    assert global_position(df, "trace_id").collect() == []
