"""Nearest neighbours by inner product over shifted Hilbert orderings.

Vectors are projected to a few random directions, shifted, and numbered along a
Hilbert curve, several times with other directions and shifts. Spark range-
partitions each ordering by its key. Vectors near each other mostly lie near
each other in some ordering, so every query is compared with the rows before
and after it in each, and the merged best give a floor under its k-th score.

In many dimensions no ordering brings all neighbours together, so the floor
decides what else is read: vectors are kept in blocks along the first ordering,
each with its centre and radius, and a block takes part for a group of queries
unless its largest possible inner product is below their floors. The result is
therefore complete; clustered vectors need few blocks, evenly spread ones all.

Defined results: vectors that are null, zero, of another length than most, or
that hold null or non-finite components take no part; equal scores go to the
smaller id; with fewer than k other vectors all are returned; copies of a vector
under other ids are neighbours like any others; rows that repeat an id are one
query and one neighbour, at the best score any of them has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.llm.common import stored

ORDERINGS = 4
AXES = 8
AXIS_BITS = 7
BLOCK = 2048
QUERY_GROUP = 1024
# Rounding of inner products; scores this close to a floor are computed again exactly.
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points with ``bits`` bits per axis.

    The transposition of Skilling, "Programming the Hilbert curve" (2004).
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[n - 1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def ordering_keys(vectors: np.ndarray, ordering: int) -> np.ndarray:
    """Hilbert keys of unit directions under the random axes and shift of one ordering."""
    random = np.random.default_rng(ordering)
    axes = random.standard_normal((vectors.shape[1], AXES))
    shift = random.uniform(0, 1, AXES)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Projections of unit vectors on such axes are close to standard normal: -4 to 4 fill the grid.
    cells = np.clip(((units @ axes + 4) / 8 * ((1 << AXIS_BITS) - 1) + shift), 0, (1 << AXIS_BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), AXIS_BITS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, is_query, vector) rows that take part, components as doubles."""
    finite = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        F.col("vec_id").cast("long"), "is_query", F.col("vector").cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda v: v != 0))
    usual = finite.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return finite.where(F.size("vector") == (usual["n"] if usual else 0))


def _blocks(size: int, same: Callable[[pd.DataFrame], np.ndarray], rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows regrouped into blocks of at most ``size`` rows of one ordering."""
    held: pd.DataFrame | None = None
    for batch in rows:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        while len(held) > size or (len(held) and not same(held).all()):
            n = min(size, int(same(held).sum()))
            yield held.iloc[:n]
            held = held.iloc[n:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def _window_scores(k: int):
    """The k best scores of each query among the block it lies in and both neighbours."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def scored(before, block, after):
            asks = block[block["is_query"]]
            near = pd.concat([b for b in (before, block, after) if b is not None])
            if len(asks):
                scores = np.stack(asks["vector"]) @ np.stack(near["vector"]).T
                scores[asks["vec_id"].to_numpy()[:, None] == near["vec_id"].to_numpy()] = -np.inf
                best = np.argsort(-scores, axis=1)[:, :k]
                found = np.take_along_axis(scores, best, axis=1)
                keep = np.isfinite(found)
                yield pd.DataFrame({"query_id": np.repeat(asks["vec_id"].to_numpy(), keep.sum(axis=1)),
                                    "vec_id": near["vec_id"].to_numpy()[best[keep]], "score": found[keep]})

        before = block = None
        for after in _blocks(BLOCK // 2, lambda h: (h["ordering"] == h["ordering"].iloc[0]).to_numpy(), batches):
            if block is not None:
                yield from scored(before, block, after)
            before, block = block, after
        if block is not None:
            yield from scored(before, block, None)

    return run


def _packed(size: int, prefix: str):
    """Sorted rows as one row per block: ids, vectors, centre, radius and lowest floor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(size, lambda h: np.ones(len(h), bool), batches):
            m = np.stack(block["vector"])
            centre = m.mean(axis=0)
            yield pd.DataFrame({
                f"{prefix}_block": [int(block["vec_id"].iloc[0])], f"{prefix}_ids": [block["vec_id"].to_numpy().tobytes()],
                f"{prefix}_vectors": [m.tobytes()], f"{prefix}_floors": [block["floor"].to_numpy().tobytes()],
                f"{prefix}_floor": [float(block["floor"].min())], f"{prefix}_centre": [centre],
                f"{prefix}_radius": [float(np.linalg.norm(m - centre, axis=1).max())]})

    return run, (f"{prefix}_block long, {prefix}_ids binary, {prefix}_vectors binary, {prefix}_floors binary, "
                 f"{prefix}_floor double, {prefix}_centre array<double>, {prefix}_radius double")


def _pair_scores(k: int):
    """The k best vectors of a block for each query of a group, at or above its floor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                asks, ids = np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.v_ids, np.int64)
                q = np.frombuffer(r.q_vectors).reshape(len(asks), -1)
                v = np.frombuffer(r.v_vectors).reshape(len(ids), -1)
                above = q @ v.T >= np.frombuffer(r.q_floors)[:, None] - SLACK
                above &= asks[:, None] != ids
                out = []
                for i in np.flatnonzero(above.any(axis=1)):
                    j = np.flatnonzero(above[i])
                    # Summed the same way for every pair, so that copies of a vector tie.
                    score = (v[j] * q[i]).sum(axis=1)
                    order = np.lexsort((ids[j], -score))
                    # An id counts once, where it is best.
                    best = order[np.sort(np.unique(ids[j][order], return_index=True)[1])[:k]]
                    out.append(pd.DataFrame({"query_id": asks[i], "vec_id": ids[j[best]], "score": score[best]}))
                if out:
                    yield pd.concat(out)

    return run


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, v: s + v * v))


def nearest_neighbours(vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of every query, best first.

    ``vectors`` holds (vec_id, vector, is_query); every other row is a candidate.
    """
    scores = "query_id long, vec_id long, score double"
    usable = usable_vectors(vectors)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                m = np.stack(rows["vector"])
                for ordering in range(ORDERINGS):
                    yield rows.assign(ordering=ordering, key=ordering_keys(m, ordering))

    keys = stored(usable.mapInPandas(
        keyed, "vec_id long, is_query boolean, vector array<double>, ordering int, key long"), "hilbert-keys")
    # The id breaks ties, so a vector with many copies is spread like any others.
    order = ["ordering", "key", F.xxhash64("vec_id")]
    near = keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_window_scores(k), scores)
    # The last bits of a score depend on the block it was computed in; a pair found twice counts once, at its lowest.
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = (near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
              .select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor")))
    first = keys.where("ordering = 0").join(floors, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(float("-inf"))))
    curve = ["key", F.xxhash64("vec_id")]
    sides = []
    for rows, size, prefix in ((first, BLOCK, "v"), (first.where("is_query"), QUERY_GROUP, "q")):
        pack, schema = _packed(size, prefix)
        sides.append(stored(rows.repartitionByRange(*curve).sortWithinPartitions(*curve)
                            .select("vec_id", "vector", "floor").mapInPandas(pack, schema), f"{prefix}-blocks"))
    blocks, groups = sides
    dot = F.aggregate(F.zip_with("v_centre", "q_centre", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    bound = (dot + _length("q_centre") * F.col("v_radius") + _length("v_centre") * F.col("q_radius")
             + F.col("v_radius") * F.col("q_radius"))
    # The stated queries in groups against all blocks: only summaries meet here.
    pairs = (blocks.select("v_block", "v_centre", "v_radius")
             .join(groups.select("q_block", "q_centre", "q_radius", "q_floor"), bound >= F.col("q_floor") - SLACK)
             .select("v_block", "q_block"))
    found = (pairs.join(blocks.select("v_block", "v_ids", "v_vectors"), "v_block")
             .join(groups.select("q_block", "q_ids", "q_vectors", "q_floors"), "q_block")
             .mapInPandas(_pair_scores(k), scores))
    # One shuffle by query serves both the merging of repeated ids and the ranking.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
