"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, per bit, the majority over the XXH64 hashes (seed 42) of a
document's word shingles, repeats included. Two fingerprints link when they
differ in at most ``max_distance`` bits, and linked documents form components.

Fingerprints of equal value are one node from the start, so copies cost one
row. The 64 bits are cut into ``max_distance + 3`` blocks; two fingerprints
within the distance agree on at least three whole blocks, so every pair meets
in some group of fingerprints that share three blocks. Inside a group a binary
trie is joined with itself: pairs of trie nodes descend together, count the
bits in which they differ and are dropped once that exceeds the budget.

Defined results: a null or blank text has fingerprint zero and links like any
other; a text shorter than one shingle is hashed whole; repeated rows come out
as often as they came in; rows with a null id keep a fingerprint and take the
component of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import stored
from tracefold.operators.graph import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(len(hashes), BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column, computed in Arrow batches."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    of_batches.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of_batches, "long")(text)


def trie_links(prints: np.ndarray, group: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of one group whose fingerprints differ in at most ``budget`` bits.

    ``prints`` (unsigned, distinct within a group) are sorted by (group, print),
    so every trie node is a range of rows. All groups descend level by level
    together, each starting as its root paired with itself.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(group)]
    a_lo, a_hi = starts, ends
    b_lo, b_hi = starts, ends
    errors = np.zeros(len(starts), dtype=np.int64)
    for level in range(BITS - 1, -1, -1):
        # The rows of a node whose next bit is set follow those where it is not.
        ones = np.r_[0, np.cumsum((prints >> np.uint64(level)) & np.uint64(1)).astype(np.int64)]
        a_cut = a_hi - (ones[a_hi] - ones[a_lo])
        b_cut = b_hi - (ones[b_hi] - ones[b_lo])
        same = a_lo == b_lo
        kids = [
            (a_lo, a_cut, b_lo, b_cut, errors, None),
            (a_cut, a_hi, b_cut, b_hi, errors, None),
            (a_lo, a_cut, b_cut, b_hi, errors + 1, None),
            (a_cut, a_hi, b_lo, b_cut, errors + 1, ~same),
        ]
        parts = []
        for al, ah, bl, bh, err, allowed in kids:
            keep = (ah > al) & (bh > bl) & (err <= budget) & ~((al == bl) & (ah - al < 2))
            if allowed is not None:
                keep &= allowed
            parts.append((al[keep], ah[keep], bl[keep], bh[keep], err[keep]))
        a_lo, a_hi, b_lo, b_hi, errors = (np.concatenate(x) for x in zip(*parts))
    return np.minimum(a_lo, b_lo), np.maximum(a_lo, b_lo)


def _group_stars(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Each linked node paired with the smallest node it reaches inside its group."""
    label = nodes.copy()
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        if np.array_equal(before, label):
            break
    linked = np.flatnonzero(label != nodes)
    return pd.DataFrame({"src": nodes[linked], "dst": label[linked]})


def _links_of_sorted(budget: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            group = rows.groupby(["part", "shared"], sort=False).ngroup().to_numpy()
            prints = rows["fingerprint"].to_numpy().astype(np.uint64)
            order = np.lexsort((prints, group))
            left, right = trie_links(prints[order], group[order], budget)
            return _group_stars(rows["node"].to_numpy()[order], left, right)

        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = rows.iloc[-1]
            open_group = (rows["part"] == last["part"]) & (rows["shared"] == last["shared"])
            held = rows[open_group]
            if not open_group.all():
                yield links(rows[~open_group])
        if held is not None and len(held):
            yield links(held)

    return run


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(src, dst) links that connect all ``node`` rows whose fingerprints are within the distance."""
    blocks = max_distance + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    shared = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shared]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("node", "fingerprint", F.explode(keys).alias("k")).select("node", "fingerprint", "k.*")
    return (keyed.repartition("part", "shared").sortWithinPartitions("part", "shared")
            .mapInPandas(_links_of_sorted(max_distance), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document; the component is its smallest reachable doc_id."""
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    return group_fingerprints(prints, max_distance).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of stored (doc_id, fingerprint) rows with one fingerprint per id."""
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = near_links(nodes.where(F.col("node").isNotNull()), max_distance)
    parts = connected_components(links)
    classes = (nodes.join(parts, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
