"""Source mixes against shares worked out step by step, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracefold.llm.mixing import mix_sources, text_quality

SCHEMA = "doc_id long, source string, text string, size string, key double, range int"


def docs(spark, rows):
    """Documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, source, text, "x", 0.5, 1) for i, source, text in rows], SCHEMA)


def shares(sizes, weights, share, limit):
    """Targets by sharing out again and again what full sources leave."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left = share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in order if target[s] < limit * sizes[s]]
        total = sum(weight[s] for s in open_)
        given = {s: min(limit * sizes[s] - target[s], left * weight[s] / total) for s in open_}
        for s, words in given.items():
            target[s] += words
        left -= sum(given.values())
    return target


def test_targets_are_met_to_the_word(spark):
    rows = [(i, f"s{i % 4}", "w " * (i % 17)) for i in range(300)]
    rows += [(i, "s1", "a\tb\nc") for i in range(300, 900)]
    rows += [(1000, None, "one two"), (None, "s2", "x y"), (None, "s2", "x y"), (1001, "s9", None), (1002, "s9", "  \n")]
    got = mix_sources(docs(spark, rows), (3, 1, 2), 1.5, 2).collect()
    assert len(got) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == r["epochs"] * r["size"] + r["part"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert sizes == {s: sum(len((t or "").split()) for _, x, t in rows if x == s) for s in sizes}
    assert target == pytest.approx(shares(sizes, (3, 1, 2), 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    # At most one document of a source is taken in part.
    assert all(sum(0 < r["part"] < r["size"] for r in got if r["source"] == s) <= 1 for s in sizes)


def test_the_mix_does_not_depend_on_how_rows_are_dealt(spark):
    table = docs(spark, [(i, "ab"[i % 2], "w " * (i % 9)) for i in range(200)])
    first, second = (sorted(map(tuple, mix_sources(table.repartition(n), (1, 2), 0.7).collect())) for n in (1, 7))
    assert first == second


def test_better_documents_come_first_more_often(spark):
    table = docs(spark, [(i, "a", "w w") for i in range(4000)])
    mixed = mix_sources(table, (1,), 0.25, quality=F.when(F.col("doc_id") < 2000, 3.0).otherwise(1.0)).collect()
    good, poor = (sum(r["taken"] > 0 for r in mixed if (r["doc_id"] < 2000) == side) for side in (True, False))
    assert good + poor == 1000 and 2.2 < good / poor < 3.5


def test_text_quality_and_empty_tables(spark):
    texts = spark.createDataFrame([("Plain words, and numbers: 12.",), ("%% && ** ## word",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(text_quality("text")).collect()] == [1.0, 0.05, 1.0, 0.05]
    assert mix_sources(docs(spark, []), (3, 1), 1.5).collect() == []
