"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np

from tracefold.llm import periods

SCHEMA = "doc_id long, text string, runs string, n_words string"


def all_runs(words, min_length, exponent):
    out = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(min_length, exponent * period) and not any(run[d:] == run[:-d] for d in range(1, period)):
                out.append((start, len(run), period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    draw = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words = [b"%d" % draw.randint(0, draw.randint(1, 4)) for _ in range(draw.randint(0, 60))]
            if words and draw.random() < 0.6:
                at, period = draw.randrange(len(words)), draw.randint(1, 12)
                words[at:] = (words[at:at + period] * len(words))[:len(words) - at]
            texts.append(words)
        for min_length, exponent in ((6, 4), (3, 5)):
            assert periods._search(texts, min_length, exponent) == [all_runs(t, min_length, exponent) for t in texts]


def test_successor_matches_a_scan():
    draw = np.random.default_rng(1)
    values = draw.permutation(300)
    tree = periods.WaveletTree(values)
    low = draw.integers(0, 300, 500)
    high = low + draw.integers(0, 300 - low + 1)
    bound = draw.integers(0, 300, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, bound)]
    assert tree.successor(low, high, bound).tolist() == expected


def test_documents_keep_one_period_of_each_run(spark):
    rows = [(1, "say a b a b\ta b a b end"), (1, "no no no no no"), (2**60 + 1, "x " * 40), (None, None), (3, ""), (4, " \n "),
            (5, " ".join(map(str, range(100))))]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).coalesce(1)
    found = periods.periodic_runs(table)
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in found.collect()]
    assert got == [(1, 10, [(1, 8, 2)], "say a b end"), (1, 5, [], "no no no no no"), (2**60 + 1, 40, [(0, 40, 1)], "x"),
                   (None, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 100, [], " ".join(map(str, range(100))))]
    longest = periods.run_digests(found).select("n_runs", "start", "length", "period", "exponent_milli").collect()
    assert [tuple(r) for r in longest[:3]] == [(1, 1, 8, 2, 4000), (0, None, None, None, None), (1, 0, 40, 1, 40000)]
    assert periods.periodic_runs(table.where("doc_id = 99")).collect() == []
