"""Toxicity scores from a learned lexicon, matched with spelling errors and in context.

Learning takes a bounded sample of labelled rows. Its lexicon holds the words,
and the word beginnings, that mark toxic texts and hardly occur in others. The
lexicon is a trie; a Levenshtein automaton walks it together with each word of
a text, so terms within one edit are found without comparing the word to every
term. Each hit gets a context weight: the hits around it raise it, quotation
marks around it or a reporting verb before it lower it. A logistic regression
turns the sums of a text into a score between 0 and 1.

Defined results: a null or blank text gets the score of a text without hits;
every other row is scored over its whole text; without labelled rows of both
kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile("[\"“”«»]")
# Verbs that introduce somebody else's words.
REPORTING = frozenset(["said", "says", "wrote", "quoted", "reported", "called"])
STEM_LENGTHS = range(4, 9)
FUZZY_LENGTH = 6
WINDOW = 6
QUOTED_WEIGHT = 0.25
FEATURES = 4


@dataclass
class ToxicityModel:
    """What scoring needs: terms, beginnings of words, and regression weights."""

    words: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=lambda: [0.0] * FEATURES)
    intercept: float = -50.0


class LexiconAutomaton:
    """The product of a Levenshtein automaton (one edit) and the lexicon trie, determinised lazily."""

    CACHE = 500_000

    def __init__(self, words: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: set[int] = set()
        for term in words:
            self.ends[self._add(term)] = 1 if len(term) >= FUZZY_LENGTH else 0
        for term in stems:
            self.stems.add(self._add(term))
        self.sets: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})
        self.known: dict[str, int] = {}

    def _add(self, term: str) -> int:
        node = 0
        for c in term:
            if c not in self.children[node]:
                self.children[node][c] = len(self.children)
                self.children.append({})
            node = self.children[node][c]
        return node

    def _state(self, positions: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing from the word.
        full = positions | {(child, 1) for node, edits in positions if not edits
                            for child in self.children[node].values()}
        key = frozenset(p for p in full if not (p[1] and (p[0], 0) in full))
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
        return self.numbers[key]

    def _move(self, state: int, c: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.sets[state]:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        self.moves[state][c] = out = self._state(after) if after else -1
        return out

    def match(self, word: str) -> int:
        """0 for no term, 1 for a misspelled one, 2 for a term or a word with a listed beginning."""
        state, best = self.start, 0
        for c in word:
            state = self.moves[state].get(c) if c in self.moves[state] else self._move(state, c)
            if state < 0:
                return 0
            if any(not edits and node in self.stems for node, edits in self.sets[state]):
                return 2
        for node, edits in self.sets[state]:
            if node in self.ends and edits <= self.ends[node]:
                best = max(best, 2 - edits)
        return best

    def matches(self, words: list[str]) -> list[tuple[int, int]]:
        """(index, match) of the words that hit the lexicon."""
        new = set(words).difference(self.known)
        if len(self.known) > self.CACHE:
            self.known.clear()
            new = set(words)
        for w in new:
            self.known[w] = self.match(w)
        found = list(map(self.known.__getitem__, words))
        return [(i, m) for i, m in enumerate(found) if m] if any(found) else []


def text_features(text: str | None, lexicon: LexiconAutomaton) -> list[float]:
    """Log counts of exact and misspelled hits, their density, and the strongest context window."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    hits = lexicon.matches(words) if words else []
    if not hits:
        return [0.0] * FEATURES
    spans = [m.span() for m in WORD.finditer(lowered)]
    at = np.array([i for i, _ in hits])
    strength = np.array([1.0 if m == 2 else 0.5 for _, m in hits])
    for k, i in enumerate(at):
        before = lowered[spans[max(0, i - WINDOW)][0]:spans[i][0]]
        after = lowered[spans[i][1]:spans[min(len(spans) - 1, i + WINDOW)][1]]
        if (QUOTES.search(before) and QUOTES.search(after)) or REPORTING.intersection(WORD.findall(before)):
            strength[k] *= QUOTED_WEIGHT
    exact = np.array([m == 2 for _, m in hits])
    sums = np.r_[0.0, np.cumsum(strength)]
    windows = sums[np.searchsorted(at, at + WINDOW, "right")] - sums[np.searchsorted(at, at - WINDOW, "left")]
    return [float(np.log1p(strength[exact].sum())), float(np.log1p(strength[~exact].sum())),
            float(strength.sum() / np.sqrt(len(words))), float((windows * strength).max())]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 60) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)),
                               x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _terms(text: str | None) -> dict[str, str]:
    """Distinct words of a text, and their beginnings marked by a closing star, with the words around each."""
    words = WORD.findall((text or "").lower())
    around = {w: f"{a} {b}" for a, w, b in zip(["", *words], words, [*words[1:], ""])}
    return around | {w[:n] + "*": ab for w, ab in around.items() for n in STEM_LENGTHS if len(w) >= n}


def _sketch(text: str | None) -> int:
    """The smallest hash of three words in a row: mostly equal for near copies, which then count once."""
    words = (text or "").lower().encode().split()
    return min((xxhash.xxh3_64_intdigest(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))),
               default=0) >> 1


def choose_terms(texts: list[dict[str, str]], clean_counts: dict[str, int], n_clean: int, depth: int = 3,
                 min_share: float = 0.006, min_ratio: float = 30.0) -> tuple[list[str], list[str]]:
    """Words and stems that cover the toxic texts ``depth`` times, the widest first.

    A term qualifies when it is ``min_ratio`` times as frequent in toxic texts,
    and a beginning when several words share it. Words of a passage that toxic
    texts copy from each other stand between the same words every time and don't
    qualify. A text stops counting once enough chosen terms cover it, so words
    that only accompany an insult gain nothing; a term must still gain two texts
    and ``min_share`` of them. ``texts`` map each term to the words around it.
    """
    min_gain = max(2, round(min_share * len(texts)))
    counts = Counter(t for terms in texts for t in terms)
    settings: dict[str, set[str]] = {}
    for terms in texts:
        for t, around in terms.items():
            settings.setdefault(t, set()).add(around)
    widest: Counter = Counter()
    for t, n in counts.items():
        if not t.endswith("*"):
            for size in STEM_LENGTHS:
                if len(t) >= size:
                    widest[t[:size] + "*"] = max(widest[t[:size] + "*"], n)
    rate = lambda t: ((counts[t] + 0.5) / (len(texts) + 1)) / ((clean_counts.get(t, 0) + 0.5) / (n_clean + 1))
    left = [depth] * len(texts)
    where: dict[str, list[int]] = {}
    for i, terms in enumerate(texts):
        for t in terms:
            if (counts[t] >= max(min_gain, 1.5 * widest[t]) and rate(t) >= min_ratio
                    and len(settings[t]) >= max(2, 0.6 * counts[t])):
                where.setdefault(t, []).append(i)
    gain = {t: len(at) for t, at in where.items()}
    words: list[str] = []
    stems: list[str] = []
    while gain:
        # Ties go to whole words, then to the longer and the alphabetically first term.
        best = max(gain, key=lambda t: (gain[t], not t.endswith("*"), len(t), t))
        now = sum(left[i] > 0 for i in where[best])
        if now < gain[best]:
            gain[best] = now
            if now < min_gain:
                del gain[best]
            continue
        del gain[best]
        if best in stems:
            # Its texts are covered already; as a word of its own it is also found misspelled.
            words.append(best)
            continue
        if any(best.startswith(s) or best.endswith("*") and s.startswith(best.rstrip("*")) for s in stems):
            continue
        (stems if best.endswith("*") else words).append(best.rstrip("*"))
        for i in where[best]:
            left[i] -= 1
    return words, stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``labels`` holds (doc_id, toxic). Term counts are summed by Spark; only
    qualifying terms and four numbers per sampled text reach the driver.
    """
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sketch = F.pandas_udf(lambda texts: pd.Series([_sketch(t) for t in texts], dtype="int64"), "long")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                    .select("text", "toxic", sketch("text").alias("sketch")).dropDuplicates(["sketch", "toxic"]),
                    "toxicity-sample")
    n_toxic, n_clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic: Counter = Counter()
            clean: Counter = Counter()
            for text, label in zip(rows["text"], rows["toxic"]):
                (toxic if label else clean).update(_terms(text).keys())
            every = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"term": every, "toxic": [toxic[t] for t in every], "clean": [clean[t] for t in every]})

    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    counts = (sample.mapInPandas(count_terms, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= 2) & (ratio >= 30)))
    clean_counts = {r["term"]: r["clean"] for r in counts.collect()}

    def qualifying(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [[(t, a) for t, a in _terms(text).items() if t in clean_counts] for text in rows["text"]]
            yield pd.DataFrame({"terms": [[t for t, _ in f] for f in found], "around": [[a for _, a in f] for f in found]})

    texts = [dict(zip(r["terms"], r["around"])) for r in sample.where("toxic = 1").select("text").mapInPandas(
        qualifying, "terms array<string>, around array<string>").collect()]
    words, stems = choose_terms(texts, clean_counts, n_clean)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = LexiconAutomaton(words, stems)
        for rows in batches:
            yield pd.DataFrame({"x": [text_features(t, lexicon) for t in rows["text"]], "toxic": rows["toxic"]})

    table = sample.select("text", "toxic").mapInPandas(features, "x array<double>, toxic int").toPandas()
    w = _logistic(np.array(table["x"].tolist()), table["toxic"].to_numpy(dtype=float))
    return ToxicityModel(words, stems, [float(v) for v in w[:-1]], float(w[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of a text column."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = LexiconAutomaton(model.words, model.stems)
        weights = np.array(model.weights)
        for texts in batches:
            x = np.array([text_features(t, lexicon) for t in texts]).reshape(len(texts), FEATURES)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights + model.intercept, -500, 500))))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
