"""Phrases whose words occur together far more often than apart.

Texts are lower-cased (A to Z only) and split into pieces at punctuation and
line ends, pieces into words. Every run of words within a piece gets a
Rabin-Karp fingerprint: prefix polynomials over the bytes give the fingerprints
of words, and those extend to runs one word at a time.

A phrase can be frequent only if the two phrases one word shorter inside it are.
So the texts are read once per phrase length. Tasks count the fingerprints of
runs whose parts are frequent, and the shuffle adds up their counts, with a check
sum and a pointer to some documents that hold the run. Frequent fingerprints set
bits in a table of fixed size that the next pass consults.

A last pass follows the pointers and writes out the words of frequent phrases
only. If the check sum shows that runs of other words had the same fingerprint,
those are counted again by their text. Coinciding fingerprints and table bits thus
cost some work but do not change a count.

Defined results: a null text is empty; rows of a null language count as
``und``; repeated rows count each; an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.llm.common import Numbers, stored

# Bytes of text searched at once, just below a power of two, as the tables of powers are sized by it.
CHUNK = (1 << 21) - 16
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
MIX = np.uint64(0xC2B2AE3D27D4EB4F)

# Groups of documents that pointers tell apart.
HOMES = 256

# Pieces end at punctuation and line ends; tabs separate words as spaces do.
BREAKS = b".,;:!?\n\x0b\x0c\r"
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PLAIN = bytes.maketrans(LETTERS + BREAKS + b"\t", LETTERS.lower() + b"\n" * len(BREAKS) + b" ")


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(size, b, np.uint64), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of a chunk translated by ``PLAIN``: fingerprint, check, piece and start of each."""

    def __init__(self, chunk: bytes, lang: str, width: int = 64):
        text = np.frombuffer(b"\n" + chunk + b"\n", np.uint8)
        ends_piece = text == 10
        gap = ends_piece | (text == 32)
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        start, end = edges[0::2], edges[1::2]
        hashes = []
        for base in BASES:
            up, down = _powers(base, 1 << len(text).bit_length())
            sums = np.cumsum((text + np.uint64(1)) * up[:len(text)], dtype=np.uint64)
            hashes.append(_mixed((sums[end - 1] - sums[start - 1]) * down[start] ^ np.uint64(xxhash.xxh3_64_intdigest(lang))))
        # Narrower fingerprints coincide more often.
        self.mask = np.uint64((1 << 64) - (1 << (64 - width)))
        self.fingerprint, self.second = hashes[0] & self.mask, hashes[1]
        self.piece = np.cumsum(ends_piece, dtype=np.int32)[start]
        self.start = start - 1

    def runs(self, frequent: FrequentBits, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, fingerprint) of the runs of 1, 2, ... words whose parts are all frequent."""
        at, found = np.arange(len(self.start)), self.fingerprint
        for size in range(1, longest + 1):
            yield at, found
            if size < longest:
                kept = frequent.have(found)
                at, found = at[kept], found[kept]
                joined = at[1:] == at[:-1] + 1
                if size == 1:
                    joined &= self.piece[at[1:]] == self.piece[at[:-1]]
                at, found = at[:-1][joined], found[:-1][joined]
                found = _mixed(found * MIX + self.fingerprint[at + size]) & self.mask

    def checks(self, at: np.ndarray, size: int) -> np.ndarray:
        """8 bits for each run of ``size`` words that do not depend on its fingerprint."""
        check = self.second[at]
        for i in range(1, size):
            check = _mixed(check + self.second[at + i])
        return (check >> np.uint64(56)).astype(np.int64)


class FrequentBits:
    """A table of ``2**bits`` bits, with the bit of every frequent fingerprint set."""

    def __init__(self, bits: int):
        self.bits = bits
        self.table = np.zeros(1 << (bits - 6), np.uint64)

    def add(self, fingerprints: DataFrame) -> None:
        """Set the bits of a column of fingerprints; at most the table itself comes to the driver."""
        place = fingerprints.select(F.shiftrightunsigned("fingerprint", 64 - self.bits).alias("place"))
        rows = place.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        self.table[rows["word"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)

    def have(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints >> np.uint64(64 - self.bits)
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


@dataclass
class Chunk:
    """A part of a batch's texts in one language that ends where a piece ends."""

    lang: str
    text: bytes
    ends: np.ndarray     # where the documents end, counted from the start of ``text``
    homes: np.ndarray    # the group of each document

    def homes_at(self, starts: np.ndarray) -> np.ndarray:
        return self.homes[np.searchsorted(self.ends, starts, "right")]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, parts in texts.items():
            ends = np.cumsum([len(t) + 1 for t in parts])
            homes = np.array([xxhash.xxh3_64_intdigest(t) % HOMES for t in parts])
            text = b"\n".join(parts).translate(PLAIN)
            start = 0
            while start < len(text):
                end = text.rfind(b"\n", start, start + CHUNK) + 1 if len(text) - start > CHUNK else len(text)
                if end == 0:
                    end = text.find(b"\n", start + CHUNK) + 1 or len(text)
                yield Chunk(lang, text[start:end], ends - start, homes)
                start = end


def _at_home(fingerprint: Column, home: Column) -> Column:
    """A fingerprint that is found in one group of documents only."""
    return fingerprint.bitwiseXOR(F.shiftleft(home, 56))


def _written_out(texts: DataFrame, longest: int, width: int, frequent: FrequentBits, wanted: FrequentBits,
                 at_home: bool) -> DataFrame:
    """(lang, words, fingerprint, phrase, check, times) of the wanted phrases, per chunk of text.

    With ``at_home`` a phrase is written out only from the group of documents
    that its pointer names. A row of 0 words counts all words of the chunk.
    """
    tables = texts.sparkSession.sparkContext.broadcast((frequent, wanted))

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = tables.value
        for chunk in _chunks(batches):
            words, text = Words(chunk.text, chunk.lang, width), chunk.text.split()
            homes = chunk.homes_at(words.start).astype(np.uint64) << np.uint64(56)
            number = np.fromiter(map(Numbers().__getitem__, text), np.int64, len(text))
            sizes, prints, phrases, checks, times = [0], [0], [b""], [0], [len(text)]
            before, same = np.arange(len(text)), number
            for n, (at, found) in enumerate(words.runs(frequent, longest), 1):
                # Equal numbers stand for equal words, whatever their fingerprints are.
                if n > 1:
                    same = same[np.searchsorted(before, at)] * len(text) + number[at + n - 1]
                    same = np.unique(same, return_inverse=True)[1]
                before = at
                chosen = wanted.have(found ^ homes[at] if at_home else found)
                _, first, counts = np.unique(same[chosen], return_index=True, return_counts=True)
                first = np.flatnonzero(chosen)[first]
                phrases += [b" ".join(text[i:i + n]) for i in at[first].tolist()]
                prints += found[first].view(np.int64).tolist()
                checks += words.checks(at[first], n).tolist()
                times += counts.tolist()
                sizes += [n] * len(first)
            yield pa.record_batch(
                [pa.array([chunk.lang] * len(sizes)), pa.array(sizes, pa.int32()), pa.array(prints, pa.int64()),
                 pa.array(phrases, pa.binary()), pa.array(checks, pa.int64()), pa.array(times, pa.int64())],
                ["lang", "words", "fingerprint", "phrase", "check", "times"])

    return texts.mapInArrow(write_out, "lang string, words int, fingerprint long, phrase binary, check long, times long")


def count_phrases(docs: DataFrame, longest: int = 5, min_count: int = 100, table_bits: int = 26,
                  width: int = 64) -> DataFrame:
    """(lang, words, phrase, count) of all phrases of up to ``longest`` words that occur ``min_count`` times.

    The row of 0 words and an empty phrase counts all words of the language.
    ``table_bits`` sizes the tables of frequent phrases, ``width`` is that of
    fingerprints; smaller ones only cost time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent, located = FrequentBits(table_bits), FrequentBits(table_bits)
    levels = []
    for size in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(frequent)

        def count(batches: Iterator[pa.RecordBatch], size=size, shared=shared) -> Iterator[pa.RecordBatch]:
            for chunk in _chunks(batches):
                words = Words(chunk.text, chunk.lang, width)
                *_, (at, found) = words.runs(shared.value, size)
                prints, first, which, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                sums = np.bincount(which, words.checks(at, size), len(prints)).astype(np.int64)
                yield pa.record_batch([pa.array(prints.view(np.int64)), pa.array(times), pa.array(sums),
                                       pa.array(chunk.homes_at(words.start[at[first]]))], ["fingerprint", "times", "sums", "home"])

        rows = texts.mapInArrow(count, "fingerprint long, times long, sums long, home long")
        levels.append(stored(
            rows.groupBy("fingerprint").agg(F.sum("times").alias("count"), F.sum("sums").alias("sums"), F.min("home").alias("home"))
            .where(F.col("count") >= min_count).withColumn("words", F.lit(size)), f"phrases-of-{size}"))
        frequent.add(levels[-1].select("fingerprint"))
        located.add(levels[-1].select(_at_home(F.col("fingerprint"), F.col("home")).alias("fingerprint")))
        shared.unpersist()

    counted = reduce(DataFrame.unionAll, levels)
    written = stored(_written_out(texts, longest, width, frequent, located, at_home=True), "written-phrases")
    key = ["words", "fingerprint"]
    clear = stored(written.where("words > 0").select("lang", *key, "phrase", "check").distinct().join(counted, key)
                   .where(F.col("sums") == F.col("count") * F.col("check")), "clear-phrases")
    totals = written.where("words = 0").groupBy("lang", "words", "phrase").agg(F.sum("times").alias("count"))
    found = clear.select("lang", "words", "phrase", "count").unionAll(totals)
    unclear = counted.join(clear, key, "left_anti")
    if not unclear.isEmpty():
        again = FrequentBits(table_bits)
        again.add(unclear.select("fingerprint"))
        recounted = (_written_out(texts, longest, width, frequent, again, at_home=False).join(unclear.select(*key), key, "left_semi")
                     .groupBy("lang", "words", "phrase").agg(F.sum("times").alias("count")))
        found = found.unionAll(recounted.where(F.col("count") >= min_count))
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by the score of their weakest cut.

    ``counts`` comes from :func:`count_phrases`. Cutting a phrase in two gives
    ``floor(1000 * a * n / (l * r))``, with the counts of the phrase, of all words
    and of both parts. A phrase that occurs only inside one longer phrase is left out.
    """
    counts = stored(counts, "phrase-counts")
    exact = "decimal(38,0)"
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    parts = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words")), " ").alias("right"))
    part = counts.where("words > 0")
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr(f"(cast(a * 1000 as {exact}) * n) div (cast(l as {exact}) * r)")))
    weakest = scored.groupBy("lang", "phrase", "words", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    # What lies inside a longer phrase of the same count also lies inside one that is one word longer.
    inner = F.explode(F.array(F.array_join(F.slice(parts, F.lit(1), F.col("words") - 1), " "),
                              F.array_join(F.slice(parts, F.lit(2), F.col("words") - 1), " ")))
    absorbed = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(absorbed, ["lang", "phrase", "a"], "left_anti")
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
