"""Runs of words that repeat with a fixed period, as stuck generators and copied boilerplate leave them.

A run is a longest possible stretch of words that equal the words one period
later, for at least ``exponent`` periods. Documents are taken together in
chunks, with a mark after each that equals nothing else, and searched by
internal pattern matching:

1. Prefix doubling sorts all suffixes of the chunk. Its steps also rank all
   blocks of 2, 4, 8, ... words, so equal blocks have equal ranks and lie next to
   each other in the suffix array.
2. A run of period p holds a block of b words, p <= b < 2p, that starts at a
   multiple of b / 2, together with its next occurrence, exactly p words later.
   So such blocks ask for their next occurrence, and it is a candidate if it lies
   no more than b words on. A wavelet tree over the suffix array answers all these
   questions at once: the smallest position after a given one within a range.
3. Candidates are extended both ways by comparing blocks through their ranks.

Defined results: a null, empty or blank text has no words and no runs; repeated
rows are searched each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import Numbers

# Words searched together; a longer document is a chunk of its own.
CHUNK = 1 << 16

RUNS = "array<struct<start:long,length:long,period:long>>"


def block_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and the rank of the block of 2**k symbols at each position for k = 0, 1, ...

    The last symbol must occur once. A rank is the first place of its blocks in the suffix array.
    """
    order = np.argsort(symbols, kind="stable")
    places = np.arange(len(symbols))
    keys = symbols[order]
    ranks: list[np.ndarray] = []
    rank = np.empty(len(symbols), np.int64)
    while True:
        # ``places`` of the suffix array hold the suffixes still to be told apart, sorted by ``keys``.
        new = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[places]] = places[np.flatnonzero(new)][np.cumsum(new) - 1]
        ranks.append(rank.copy())
        open_ = ~(new & np.r_[new[1:], True])
        places = places[open_]
        if not len(places):
            return order, ranks
        suffixes = order[places]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + (1 << (len(ranks) - 1))]
        sort = np.argsort(keys, kind="stable")
        keys, order[places] = keys[sort], suffixes[sort]


class WaveletTree:
    """Finds the smallest value above a bound within ranges of a list of distinct numbers."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            zeros = np.r_[0, np.cumsum(~one)]
            self.levels.append((bit, zeros))
            values = np.r_[values[~one], values[one]]
        self.values = values

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Per range [low, high) the smallest value above ``bound``, or -1."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = (bound + 1 >> bit) & 1 == 1
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        # ``below`` values of the range are at most the bound; the next one in size is the answer.
        found = below < high - low
        a, b, left = low[found], high[found], below[found]
        for _, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = left >= zb - za
            left = np.where(one, left - (zb - za), left)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        out = np.full(len(low), -1, np.int64)
        out[found] = self.values[a]
        return out


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from positions a < b on (``step`` 1), or before them (-1)."""
    a, b = a.copy(), b.copy()
    first = a.copy()
    for k in range(len(ranks) - 1, -1, -1):
        size = 1 << k
        if step > 0:
            same = ranks[k][a] == ranks[k][b]
        else:
            same = (a >= size) & (ranks[k][np.maximum(a - size, 0)] == ranks[k][np.maximum(b - size, 0)])
        a += step * size * same
        b += step * size * same
    return np.abs(a - first)


def find_runs(symbols: np.ndarray, min_length: int, exponent: int) -> np.ndarray:
    """(start, period, length) rows of all runs, in order. The last symbol must occur once."""
    order, ranks = block_ranks(symbols)
    found = [np.zeros((0, 3), np.int64)]
    counts = [np.bincount(rank, minlength=len(symbols)) for rank in ranks]
    if len(ranks) < 2:
        return found[0]
    # Suffixes that begin like no other have no next occurrence and are left out.
    listed = np.repeat(counts[1] > 1, counts[1])
    place = np.r_[0, np.cumsum(listed)]
    tree = WaveletTree(order[listed])
    for k in range(1, len(ranks)):
        block, rank, many = 1 << k, ranks[k], counts[k]
        asking = np.arange(0, len(rank), block // 2)
        asking = asking[many[rank[asking]] > 1]
        low = rank[asking]
        after = tree.successor(place[low], place[low + many[low]], asking)
        period = after - asking
        near = (after >= 0) & (period <= block) & ((period > block // 2) | (k == 1))
        at, after, period = asking[near], after[near], period[near]
        start = at - _common(ranks, at, after, -1)
        length = after + _common(ranks, at, after, 1) - start
        long = length >= np.maximum(min_length, exponent * period)
        found.append(np.stack([start, period, length], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def _search(texts: list[list[bytes]], min_length: int, exponent: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, by start and period."""
    numbers = Numbers()
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    words = np.fromiter((numbers[w] for text in texts for w in (*text, b" ")), np.int64, int(ends[-1]))
    # Texts share no symbol, and the mark after each one occurs once.
    symbols = words + np.repeat(np.arange(len(texts)) * len(numbers), sizes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(symbols, min_length, exponent)
    for text, (start, period, length) in zip(np.searchsorted(ends, runs[:, 0], "right").tolist(), runs.tolist()):
        out[text].append((start - int(ends[text] - sizes[text]), length, period))
    return out


def _without(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and in the first period of each, unless another run repeats them."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame, min_length: int = 6, exponent: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text) per document.

    ``runs`` holds start, length and period of every run of at least ``min_length``
    words and ``exponent`` periods (4 or more), by start and period. The collapsed
    text keeps one period of each; its words are joined by one space.
    """
    if exponent < 4 or min_length < 3:
        raise ValueError("runs need at least four periods and three words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n_words, runs, collapsed, chunk, held = [], [], [], [], 0
            for i, text in enumerate(texts, 1):
                chunk.append(text.split() if text else [])
                held += len(chunk[-1])
                if held >= CHUNK or i == len(texts):
                    found = _search(chunk, min_length, exponent)
                    n_words += map(len, chunk)
                    runs += found
                    collapsed += map(_without, chunk, found)
                    chunk, held = [], 0
            ends = np.cumsum([0, *map(len, runs)])
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                                   pa.array(collapsed, pa.binary())], ["doc_id", "n_words", "runs", "collapsed_text"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(search, f"doc_id long, n_words long, runs {RUNS}, collapsed_text binary").withColumn(
        "collapsed_text", F.col("collapsed_text").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text."""
    line = F.concat(F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n"),
                    F.when(F.size("runs") > 0, "\n").otherwise(""))
    # The smallest of these is the longest run, the earliest of equal length.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
