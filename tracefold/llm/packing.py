"""Packing tokenised documents into training sequences by cutting-stock column generation.

A document is tokenised whole, closed with an end token, and cut only where it
exceeds a sequence: into full sequences and one remainder. Remainders are
counted by length in steps of ``step`` tokens. Over that histogram a linear
program chooses patterns (how many pieces of each length share a sequence); new
patterns are priced by a knapsack dynamic program until none improves it. The
patterns are rounded down to whole sequences, what the rounding leaves over is
packed first-fit decreasing, and the n-th piece of a length takes the n-th
place the patterns hold for that length.

Only the histogram (one row per length step) reaches the driver. Pieces are
numbered per length within each task and shifted by the counts of earlier
tasks, so a length shared by many documents is never gathered in one task.

Defined results: a null or empty text consists of the end token alone; repeated
rows are packed each; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracefold.llm.common import stored

CACHE = 1_000_000
DOCS_AT_ONCE = 256

Plan = list[tuple[dict[int, int], int]]


class WordTokenizer:
    """Token ids of texts, joined from the ids of their words.

    For tokenizers that drop white space and never join text across it: then a
    word has the same ids in every text, and only words not seen before need
    the tokenizer. Ids are kept as little-endian unsigned 32-bit values.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.known: dict[bytes, bytes] = {b"": b""}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, new: set[bytes]) -> None:
        # A closing full stop or comma after a letter is always a token of its own.
        stems = {w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalpha() else w for w in new}
        stems = list((stems | {b".", b","}).difference(self.known))
        self.known.update(zip(stems, self._encode(stems)))
        for w in new.difference(self.known):
            self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > CACHE:
            self.known = {b"": b""}
        # Letter case is dropped by the tokenizer, except inside the names of special tokens.
        split = [(raw if b"<|" in raw else raw.lower()).replace(b"\n", b" ").split(b" ")
                 for raw in ((t or "").encode() for t in texts)]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept for its later tasks."""
    if spec not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[spec] = WordTokenizer(spec)
    return _tokenizers[spec]


def tokenised_pieces(docs: DataFrame, tokenizer_spec: str, length: int, step: int, end_id: int,
                     keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``length`` ids, numbered within their task and length step."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer_spec)
        task = TaskContext.get().partitionId()
        numbers: defaultdict[int, int] = defaultdict(int)
        for rows in batches:
            for at in range(0, len(rows), DOCS_AT_ONCE):
                part = rows.iloc[at:at + DOCS_AT_ONCE]
                out = []
                for doc, ids in zip(part["doc_id"], encoder.encode_all(part["text"].tolist())):
                    ids += end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start:start + 4 * length]
                        size = -(-len(piece) // (4 * step))
                        out.append((doc, start // 4, len(piece) // 4, len(ids) // 4, zlib.crc32(piece),
                                    piece if keep_ids else None,
                                    size, task, numbers[size]))
                        numbers[size] += 1
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids",
                                                 "size", "task", "number"])

    # Ids travel as text: pandas would round large ones in a batch with a null id.
    return docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        cut, "doc_id string, start long, length long, doc_tokens long, ids_crc32 long, ids binary, "
             "size int, task int, number long").withColumn("doc_id", F.col("doc_id").cast("long"))


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room``, by dynamic programming."""
    worth = np.zeros(room + 1)
    taken = [-1] * (room + 1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right").tolist()
    for r in range(int(sizes[0]), room + 1):
        options = worth[r - sizes[:fitting[r]]] + values[:fitting[r]]
        best = int(options.argmax())
        worth[r] = worth[r - 1]
        if options[best] > worth[r] + 1e-12:
            worth[r], taken[r] = options[best], best
    pattern = np.zeros(len(sizes))
    r = room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= int(sizes[taken[r]])
    return float(worth[room]), pattern


def cutting_stock(demand: dict[int, int], room: int) -> Plan:
    """(pattern, sequences) pairs that hold every piece of the histogram ``demand`` exactly once."""
    sizes = np.array(sorted(s for s, n in demand.items() if n))
    if not len(sizes):
        return []
    # Slightly uneven demand keeps the simplex method from stalling on ties.
    need = np.array([demand[int(s)] for s in sizes]) + np.random.default_rng(0).uniform(0.001, 0.01, len(sizes))
    columns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts = need / np.diag(columns)
    while True:
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, room)
        # The optimum is at least the present number of sequences divided by ``worth``.
        if worth <= 1.001:
            break
        used = np.flatnonzero(pattern)
        change = (inverse[:, used] * pattern[used]).sum(axis=1)
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        amounts -= ratios[leaves] * change
        amounts[leaves] = ratios[leaves]
        amounts = np.maximum(amounts, 0)
        columns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    plan: Plan = []
    left = np.array([demand[int(s)] for s in sizes])
    for column, amount in zip(columns.T.astype(int), amounts):
        held = column > 0
        count = min(int(amount + 1e-6), int((left[held] // column[held]).min()))
        if count:
            plan.append(({int(s): int(c) for s, c in zip(sizes[held], column[held])}, count))
            left -= count * column
    # At most one sequence per pattern was rounded away, whatever the size of the corpus.
    bins: list[tuple[int, dict[int, int]]] = []
    for k in range(len(sizes) - 1, -1, -1):
        size = int(sizes[k])
        for _ in range(left[k]):
            at = next((i for i, (free, _) in enumerate(bins) if free >= size), len(bins))
            if at == len(bins):
                bins.append((room, {}))
            free, held = bins[at]
            held[size] = held.get(size, 0) + 1
            bins[at] = (free - size, held)
    return plan + [(held, 1) for _, held in bins]


def _places(plan: Plan) -> list[tuple[int, int, int, int, int]]:
    """(size, first number, last number + 1, first sequence, sequences) per size and pattern."""
    taken: defaultdict[int, int] = defaultdict(int)
    rows = []
    sequence = 0
    for pattern, count in plan:
        for size, copies in sorted(pattern.items(), reverse=True):
            rows.append((size, taken[size], taken[size] + copies * count, sequence, count))
            taken[size] += copies * count
        sequence += count
    return rows


def pack_documents(docs: DataFrame, tokenizer_spec: str, length: int = 2048, step: int = 16,
                   end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, with its token ids.

    ``tokenizer_spec`` is the text of a tokenizer file. ``length`` must be a
    multiple of ``step``. ``ids`` holds little-endian unsigned 32-bit values, or
    NULL without ``keep_ids``, for those who only need the places.
    """
    spark = docs.sparkSession
    pieces = stored(tokenised_pieces(docs, tokenizer_spec, length, step, end_id, keep_ids), "pieces")
    counts = stored(pieces.groupBy("task", "size").agg(F.count(F.lit(1)).alias("rows")), "piece-counts")
    histogram = {r["size"]: r["rows"] for r in counts.groupBy("size").agg(F.sum("rows").alias("rows")).collect()}
    places = spark.createDataFrame(
        _places(cutting_stock(histogram, length // step)),
        "place_size int, first long, past long, first_sequence long, sequences long")
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("task", "size", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("shift"))
    ranked = pieces.join(shifts, ["task", "size"]).withColumn("rank", F.col("number") + F.col("shift"))
    # The plan has at most a few patterns per length step, however many pieces there are.
    placed = ranked.join(F.broadcast(places), (F.col("size") == F.col("place_size"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
    sequence = F.col("first_sequence") + (F.col("rank") - F.col("first")) % F.col("sequences")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "ids")
