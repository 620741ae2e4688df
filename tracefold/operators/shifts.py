"""When the traffic level within a capture shifts, as at the start and end of floods and outages."""

from __future__ import annotations

from collections.abc import Iterator
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions.decode import capture_start, decimal_value, epoch_decimal
from tracefold.functions.tokens import split_cell

BINS = 90
BIN_SECONDS = 10
PRICE = 9


def level_segments(levels: list[float], price: int = PRICE) -> list[tuple[int, int]]:
    """(first, end) runs of bins that minimize squared deviations from their means plus a price per run.

    The price is ``price`` times half the mean squared difference between
    neighbours, an estimate of the noise. Costs are whole numbers, scaled by a common
    denominator, so equal ones compare as equal: fewer runs win, then earlier shifts.
    """
    n = len(levels)
    ratios = [float(v).as_integer_ratio() for v in levels]
    scale = lcm(*(d for _, d in ratios))
    values = [a * (scale // d) for a, d in ratios]
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    unit = lcm(*range(1, n + 1))
    pairs = 2 * max(n - 1, 1)
    noise = price * unit * sum((a - b) ** 2 for a, b in zip(values, values[1:]))
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    for end in range(1, n + 1):
        best.append(min(
            (cost + noise + pairs * (unit // (end - i)) * ((end - i) * (squares[end] - squares[i]) - (sums[end] - sums[i]) ** 2),
             runs + 1, (*shifts, i)) for i, (cost, runs, shifts) in enumerate(best)))
    starts = best[n][2]
    return list(zip(starts, (*starts[1:], n)))


def traffic_level_shifts(packets: DataFrame) -> DataFrame:
    """(trace_id, start_at, seconds, bytes_per_second): stretches of steady traffic in each capture's 15 minutes.

    Bytes are summed to 90 numbers per trace before any of them reaches Python.
    """
    start = F.unix_seconds(capture_start("trace_id"))
    place = F.floor((epoch_decimal("timestamp") - F.col("start")) / BIN_SECONDS).cast("int")
    size = F.aggregate(split_cell("frame_len"), F.lit(0.0), lambda total, t: total + F.coalesce(decimal_value(t), F.lit(0.0)))
    sums = (packets.withColumn("start", start).where("start IS NOT NULL")
            .select("trace_id", "start", F.when(place.between(0, BINS - 1), place).alias("bin"), size.alias("bytes"))
            .groupBy("trace_id", "start", "bin").agg(F.coalesce(F.sum("bytes"), F.lit(0.0)).alias("bytes")))
    # At most one entry per bin; a trace without frames in its 15 minutes has none.
    known = F.map_from_entries(F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "bytes"))))
    levels = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0.0)))
    traces = sums.groupBy("trace_id", "start").agg(known.alias("known")).select("trace_id", "start", levels.alias("levels"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(
                [(trace, start + a * BIN_SECONDS, (b - a) * BIN_SECONDS, sum(levels[a:b]) / ((b - a) * BIN_SECONDS))
                 for trace, start, levels in rows.itertuples(index=False) for a, b in level_segments(list(levels))],
                columns=["trace_id", "start", "seconds", "bytes_per_second"])

    found = traces.mapInPandas(search, "trace_id string, start long, seconds int, bytes_per_second double")
    return found.select("trace_id", F.timestamp_seconds("start").alias("start_at"), "seconds", "bytes_per_second")
