"""Removing long word sequences that an earlier document already holds.

A window is ``length`` consecutive words of one document. Every word covered by
a window that also starts in a document with a smaller id is removed.

Windows are compared in two steps, so that only a small part of them is ever
shuffled. Each window has an anchor: the smallest hash among its runs of half
its length. Neighbouring windows mostly share their anchor and form a segment.
Equal windows have equal anchors, so

1. documents exchange one row per segment whose anchor another document has too
   (anchor, content hash); a segment whose whole content occurs in an earlier
   document is removed at once;
2. only segments left over whose anchor occurs with another content too, the
   edges of copied passages, exchange their single windows.

All exchanges are aggregations to the smallest document id, which combine
before the shuffle, and joins on hashes of 128 bits; for a segment these are
its anchor and a hash by another polynomial.

Defined results: a null, empty or blank text has no words; a text shorter than
a window keeps all its words; rows with a null id are never removed from and
never count as earlier; of rows that repeat an id with other texts, each is
compared with the documents of smaller ids, never with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import map_by_id, stored

# Rows of a key that holds more than one in COMMON of all rows are joined without a shuffle.
COMMON = 1000
# A text under its id: rows that repeat an id are told apart by their texts.
ROW = ["doc_id", "text_hash"]
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, b, np.uint64), dtype=np.uint64) for b in (base, inverse))


class Hashed:
    """Hashes of all word runs of one document by prefix sums, whatever their length."""

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        size = 1 << (self.n + 1).bit_length()
        values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, self.n)
        self.sums, self.inverse = [], []
        for base in _BASES:
            up, down = _powers(base, size)
            # The second polynomial runs over other word values than the first.
            values = (values ^ (values >> np.uint64(31))) * np.uint64(base)
            self.sums.append(np.r_[np.uint64(0), np.cumsum(values * up[:self.n], dtype=np.uint64)])
            self.inverse.append(down)

    def runs(self, start: np.ndarray, length: np.ndarray | int, which: int) -> np.ndarray:
        """Hash of the ``length`` words from each ``start`` on."""
        value = (self.sums[which][start + length] - self.sums[which][start]) * self.inverse[which][start]
        return value ^ (value >> np.uint64(32))


def segments(hashed: Hashed, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, windows) of the maximal runs of windows with one anchor."""
    half = length // 2
    if hashed.n < length:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    runs = hashed.runs(np.arange(hashed.n - half + 1), half, 0)
    anchors = np.lib.stride_tricks.sliding_window_view(runs, length - half + 1).min(axis=1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return anchors[first], first, np.diff(np.r_[first, len(anchors)])


def _words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def _segment_rows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = []
            for doc, text_hash, text in zip(rows["doc_id"], rows["text_hash"], rows["text"]):
                words = _words(text)
                if len(words) < length:
                    continue
                hashed = Hashed(words)
                anchor, first, windows = segments(hashed, length)
                covered = windows + length - 1
                parts.append((np.full(len(first), doc), np.full(len(first), text_hash), anchor.view(np.int64),
                              hashed.runs(first, covered, 1).view(np.int64), first, windows))
            if parts:
                yield pd.DataFrame(dict(zip((*ROW, "anchor", "content", "first", "windows"),
                                            map(np.concatenate, zip(*parts)))))

    return run


def _window_rows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = []
            for doc, text_hash, text, spans in zip(rows["doc_id"], rows["text_hash"], rows["text"], rows["spans"]):
                hashed = Hashed(_words(text))
                at = np.concatenate([np.arange(s["first"], s["first"] + s["windows"]) for s in spans])
                parts.append((np.full(len(at), doc), np.full(len(at), text_hash), hashed.runs(at, length, 0).view(np.int64),
                              hashed.runs(at, length, 1).view(np.int64), at))
            if parts:
                yield pd.DataFrame(dict(zip((*ROW, "h1", "h2", "first"), map(np.concatenate, zip(*parts)))))

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def _with_keys(rows: DataFrame, total: int, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``keys``, which tells in ``n`` how many of ``total`` rows each key has.

    A passage that many documents share would send all its rows to one task.
    At most COMMON keys are that frequent, so those are broadcast.
    """
    frequent = F.col("n") * COMMON > total
    few = F.broadcast(keys.where(frequent).drop("n"))
    return rows.join(few, on).unionByName(
        rows.join(few, on, "left_anti").join(keys.where(~frequent).drop("n"), on))


def repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, text_hash, first, windows): runs of windows that also start in a document with a smaller id."""
    texts = _texts(docs).where("doc_id is not null")
    rows = F.count(F.lit(1)).alias("n")
    found = stored(texts.mapInPandas(
        _segment_rows(length), "doc_id long, text_hash long, anchor long, content long, first int, windows int"), "segments")
    # Most anchors occur in one document only; nothing else has to look at those.
    recurring = (found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), rows)
                 .where("low < high").select("anchor", "n"))
    found = stored(_with_keys(found, found.count(), recurring, ["anchor"]), "recurring-segments")
    total = found.count()
    contents = found.groupBy("anchor", "content").agg(F.min("doc_id").alias("owner"), rows)
    shared = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.sum("n").alias("n"))
    owned = _with_keys(found, total, contents, ["anchor", "content"])
    copied = owned.where(F.col("owner") < F.col("doc_id")).select(*ROW, "first", "windows")
    # An anchor with a single content needs no further look.
    edges = (_with_keys(owned.where(F.col("owner") == F.col("doc_id")), total, shared.where("contents > 1"), ["anchor"])
             .groupBy(*ROW).agg(F.collect_set(F.struct("first", "windows")).alias("spans")))
    windows = stored(texts.join(edges, ROW).select(*ROW, "text", "spans").mapInPandas(
        _window_rows(length), "doc_id long, text_hash long, h1 long, h2 long, first int"), "windows")
    earliest = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), rows)
    single = (_with_keys(windows, windows.count(), earliest.where("owner < last").drop("last"), ["h1", "h2"])
              .where(F.col("owner") < F.col("doc_id")).select(*ROW, "first", F.lit(1).alias("windows")))
    return copied.unionAll(single)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per document; kept words are joined by one space."""
    spans = (repeated_windows(docs, length).groupBy(*ROW)
             .agg(F.collect_list(F.struct("first", "windows")).alias("spans")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, text, spans in zip(rows["doc_id"], rows["text"], rows["spans"]):
                words = _words(text)
                kept = words
                if spans is not None:
                    change = np.zeros(len(words) + 1, int)
                    for s in spans:
                        change[s["first"]] += 1
                        change[s["first"] + s["windows"] + length - 1] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    return map_by_id(_texts(docs).join(spans, ROW, "left").select("doc_id", "text", "spans"), cut,
                     "n_words long, n_removed long, kept_text string")


def kept_digests(kept: DataFrame) -> DataFrame:
    """Word counts and the SHA-256 digest of the kept text."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
