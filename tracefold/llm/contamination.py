"""Benchmark passages inside documents, found by the q-gram lemma and verified by alignment.

An item of m characters that occurs with at most k edits shares at least
m + 1 - q - k * q of its q-grams with the document, on diagonals (document
position minus item position) no further apart than k. Shared q-grams are
counted per item in overlapping bands of diagonals; only bands that reach the
bound are aligned, by a dynamic program that stays inside the band.

Texts are compared in lower case, with runs of white space as one space, as
UTF-8 bytes. The benchmark is read in blocks of bounded size, each going over
the documents once, so its own size is not limited.

Defined results: a null or empty document has no passages; null items and items
shorter than one q-gram can't be told from chance and never match; repeated
items are reported under the smallest id, repeated documents each.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 12
BLOCK_BYTES = 8_000_000
_TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode()


def gram_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of the 12 bytes from each position on."""
    n = len(text) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    first = np.ndarray((n,), "<u8", text, 0, (1,))
    second = np.ndarray((n,), "<u8", text, GRAM - 8, (1,))
    mixed = (first * _MIX) ^ (second + (first >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(31))) * _MIX


def alignment_cost(item: bytes, text: bytes, diagonal: int, width: int) -> tuple[int, int, int]:
    """(edits, start, end) of the cheapest place of ``item`` in ``text`` on diagonals from ``diagonal`` on.

    Column j of row i stands for text position i + diagonal + j; the place may
    start and end anywhere inside the band.
    """
    codes = np.full(len(item) + width + 1, -1, np.int16)
    lo, hi = max(0, diagonal), min(len(text), diagonal + len(codes))
    codes[lo - diagonal:hi - diagonal] = np.frombuffer(text, np.uint8)[lo:hi]
    columns = np.arange(width + 1)
    far = len(item) + len(text) + 1
    cost = np.where((diagonal + columns >= 0) & (diagonal + columns <= len(text)), 0, far)
    start = diagonal + columns
    for i, byte in enumerate(item):
        match = cost + (codes[i:i + width + 1] != byte)
        skip = np.r_[cost[1:], far] + 1
        take = skip < match
        cost = np.where(take, skip, match)
        start = np.where(take, np.r_[start[1:], 0], start)
        # Extra text characters: the best cell to the left plus its distance.
        slack = cost - columns
        best = np.minimum.accumulate(slack)
        origin = np.maximum.accumulate(np.where(slack == best, columns, 0))
        cost, start = best + columns, start[origin]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), min(len(text), max(0, len(item) + diagonal + end))


@dataclass
class BenchmarkIndex:
    """q-grams of a block of benchmark items."""

    ids: list[int]
    items: list[bytes]
    edits: np.ndarray
    bound: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, bytes]], edit_rate: float) -> BenchmarkIndex:
        lengths = np.array([len(t) for _, t in rows])
        # The lemma needs one shared q-gram at least, which limits the edits of short items.
        edits = np.minimum((edit_rate * lengths).astype(int), (lengths - GRAM) // GRAM)
        hashes = [gram_hashes(t) for _, t in rows]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _TABLE_BITS, bool)
        present[grams >> np.uint64(64 - _TABLE_BITS)] = True
        return cls([i for i, _ in rows], [t for _, t in rows], edits, lengths + 1 - GRAM - edits * GRAM, grams[order],
                   np.repeat(np.arange(len(rows)), [len(h) for h in hashes])[order],
                   np.concatenate([np.arange(len(h)) for h in hashes])[order], present)

    def passages(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of every occurrence that overlaps no cheaper one of its item."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - _TABLE_BITS)])
        if not len(at):
            return []
        first = np.searchsorted(self.grams, hashes[at], "left")
        count = np.searchsorted(self.grams, hashes[at], "right") - first
        total = int(count.sum())
        if not total:
            return []
        entry = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(total)
        owner, position = self.owners[entry], np.repeat(at, count)
        diagonal = position - self.offsets[entry] + len(self.grams)
        step = self.edits[owner] + 1
        # Bands are two steps wide and start every step, so any k + 1 diagonals lie in one of them.
        band = diagonal // step
        keys = np.concatenate([np.c_[owner, b, position] for b in (band, band - 1)])
        # A q-gram that an item repeats counts once per text position.
        bands, shared = np.unique(np.unique(keys, axis=0)[:, :2], axis=0, return_counts=True)
        found: set[tuple[int, int, int, int]] = set()
        for o, b in bands[shared >= self.bound[bands[:, 0]]]:
            width = 2 * int(self.edits[o]) + 1
            place = alignment_cost(self.items[o], text, int(b * (self.edits[o] + 1) - len(self.grams)), width)
            if place[0] <= self.edits[o]:
                found.add((int(o), *place))
        kept: list[tuple[int, int, int, int]] = []
        taken: list[tuple[int, int]] = []
        last = -1
        for o, edits, start, end in sorted(found):
            if o != last:
                taken, last = [], o
            # Places taken are apart and in order, so only the two beside the new one can overlap it.
            at = bisect(taken, (start, end))
            if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                continue
            taken.insert(at, (start, end))
            kept.append((self.ids[o], edits, start, end))
        return kept


def benchmark_blocks(benchmark: DataFrame, edit_rate: float) -> Iterator[BenchmarkIndex]:
    """The benchmark's distinct texts as indexes over at most ``BLOCK_BYTES`` each."""
    squeezed = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    distinct = (benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
                .groupBy(squeezed.alias("text")).agg(F.min("item_id").alias("item_id")).orderBy("item_id"))
    rows: list[tuple[int, bytes]] = []
    held = 0
    for r in distinct.toLocalIterator():
        text = normalised(r["text"])
        if len(text) < GRAM:
            continue
        if rows and held + len(text) > BLOCK_BYTES:
            yield BenchmarkIndex.build(rows, edit_rate)
            rows, held = [], 0
        rows.append((r["item_id"], text))
        held += len(text)
    if rows:
        yield BenchmarkIndex.build(rows, edit_rate)


PASSAGES = "array<struct<item_id: long, edits: int, start: long, end: long>>"


def passages_column(text: Column, index: BenchmarkIndex) -> Column:
    """Benchmark passages of a text column; start and end count bytes of the normalised text."""
    shared = _broadcast(index)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = shared.value
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "edits", "start", "end"), p)) for p in index.passages(normalised(t))]
                             for t in texts])

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, PASSAGES)(text)


def _broadcast(index: BenchmarkIndex):
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession().sparkContext.broadcast(index)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05) -> DataFrame:
    """(doc_id, item_id, edits, start, end) for each occurrence of a benchmark item in a document."""
    found = None
    for index in benchmark_blocks(benchmark, edit_rate):
        part = docs.select("doc_id", F.explode(passages_column(F.col("text"), index)).alias("p")).select("doc_id", "p.*")
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = docs.select("doc_id", F.explode(F.lit(None).cast(PASSAGES)).alias("p")).select("doc_id", "p.*")
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in benchmark_blocks(benchmark, edit_rate):
        docs = docs.where(F.size(passages_column(docs["text"], index)) == 0)
    return docs
