"""Token counts by greedy longest-match over a vocabulary, without building the tokens.

The vocabulary is a trie of byte strings with failure links. When a word leaves
the trie at some node, the longest-match tokens of the text read so far are
already decided; each node stores how many they are and the node that holds the
unread rest. A word is therefore counted in one pass over its bytes, whatever
its tokens are.

Words are runs of characters other than ASCII white space. A word is matched
with one leading space, as vocabularies of byte-level tokenizers spell it.

Defined results: a null, empty or blank text has no words and no tokens; bytes
the vocabulary cannot spell count as one token each; repeated rows are counted
each; rows keep a null id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tracefold.llm.common import map_by_id

CACHE = 1_000_000


class LongestMatchCounter:
    """Counts greedy longest-match tokens of byte strings."""

    def __init__(self, vocabulary: list[bytes]):
        self.moves: list[dict[int, int]] = [{}]
        final = [False]
        parents: list[tuple[int, int]] = [(-1, -1)]
        for token in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for b in token:
                nxt = self.moves[node].get(b)
                if nxt is None:
                    nxt = self.moves[node][b] = len(self.moves)
                    self.moves.append({})
                    final.append(False)
                    parents.append((node, b))
                node = nxt
            final[node] = node > 0
        self.fail = [-1] * len(self.moves)
        self.popped = [0] * len(self.moves)
        # Parents come before their children in breadth-first order.
        order = [0]
        for node in order:
            order.extend(self.moves[node].values())
        for node in order[1:]:
            if final[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            parent, b = parents[node]
            at, popped = self.fail[parent], self.popped[parent]
            while at >= 0 and b not in self.moves[at]:
                popped += self.popped[at]
                at = self.fail[at]
            self.fail[node] = self.moves[at][b] if at >= 0 else -1
            self.popped[node] = popped
        self.known: dict[bytes, int] = {}

    def count(self, text: bytes) -> int:
        """Number of tokens that greedy longest-match cuts ``text`` into."""
        node = tokens = 0
        moves, fail, popped = self.moves, self.fail, self.popped
        for b in text:
            while b not in moves[node]:
                tokens += popped[node]
                node = fail[node]
            node = moves[node][b]
        while node:
            tokens += popped[node]
            node = fail[node]
        return tokens

    def count_words(self, words: list[bytes]) -> int:
        """Tokens of all words, each with its leading space."""
        known = self.known
        if len(known) > CACHE:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.count(b" " + w)
        return sum(map(known.__getitem__, words))


_counters: dict[int, LongestMatchCounter] = {}


def _counter(vocabulary: list[bytes]) -> LongestMatchCounter:
    """One counter per Python worker, kept for its later tasks."""
    key = hash(tuple(vocabulary))
    if key not in _counters:
        _counters.clear()
        _counters[key] = LongestMatchCounter(vocabulary)
    return _counters[key]


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_words, n_tokens) per document; the vocabulary, of fixed size, goes to every worker."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for rows in batches:
            words = (t.encode().split() if t else [] for t in rows["text"])
            counts = [(len(w), counter.count_words(w)) for w in words]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [c[0] for c in counts],
                                "n_tokens": [c[1] for c in counts]})

    return map_by_id(docs.select("doc_id", "text"), count, "n_words long, n_tokens long")
