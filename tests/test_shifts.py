"""Level shifts against trying every way to cut a series."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from golden import golden_rows, packets_df
from tracefold.operators.shifts import level_segments, traffic_level_shifts


def best_cut(levels, price):
    values, n = [Fraction(v) for v in levels], len(levels)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * max(n - 1, 1))
    options = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            runs = list(zip((0, *cuts), (*cuts, n)))
            spread = sum(sum((v - sum(values[a:b]) / (b - a)) ** 2 for v in values[a:b]) for a, b in runs)
            options.append((spread + price * noise * len(runs), len(runs), cuts, runs))
    return min(options)[3]


def test_segments_match_every_possible_cut():
    draw = random.Random(2)
    for _ in range(150):
        levels = [draw.choice([0, 1, 2, 2.5, 40]) for _ in range(draw.randint(1, 9))]
        price = draw.choice([0, 1, 2, 9])
        assert level_segments(levels, price) == best_cut(levels, price)


def test_a_flood_shows_as_a_segment(spark):
    start = dt.datetime(2019, 3, 4, 12, tzinfo=dt.timezone.utc)
    base = golden_rows("201903041200.txt")[0]

    def frame(trace, second, size):
        return (trace, "20190304", str(start.timestamp() + second), size, *base[4:])

    # Made up: 300 seconds of heavy traffic from the 200th on, frames outside the capture, and traces without any in it.
    rows = [frame("201903041200.txt", s, "1000" if 200 <= s < 500 else "10,5") for s in range(0, 900, 2)]
    rows += [frame("201903041200.txt", -1, "99999"), frame("201903041200.txt", 900, "99999"), frame("201903041200.txt", 5, None),
             frame("201903041300.txt", 0, "7"), frame("no start", 0, "7")]
    got = [tuple(r) for r in traffic_level_shifts(packets_df(spark, rows)).select(
        "trace_id", F.unix_seconds("start_at") - int(start.timestamp()), "seconds", "bytes_per_second").collect()]
    assert sorted(got) == [("201903041200.txt", 0, 200, 7.5), ("201903041200.txt", 200, 300, 500.0),
                           ("201903041200.txt", 500, 400, 7.5), ("201903041300.txt", 3600, 900, 0.0)]
