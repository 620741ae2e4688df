"""Personal data in texts, by weak supervision.

Patterns propose spans. Three labelers vote on each: a strict format check, a
gazetteer (top-level domains, card issuers, calling codes, area codes), and the
words before the span. Nobody labels examples: expectation-maximisation
estimates how reliable each labeler is from how the votes of all proposals of
the corpus agree, and a logistic regression learns the resulting probabilities
from votes and kind. That classifier decides on proposals that have no fixed
rule; e-mail addresses, IP addresses, card numbers and international phone
numbers are always reported.

Only counts of equal vote patterns, at most 48 rows, reach the driver.

Defined results: a null or empty text has no spans; repeated documents get equal
spans; without any proposals nothing is learned and nothing is added. Spans
count code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import stored

# Kinds that are always reported, then those the classifier decides on.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "national_id")

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Common top-level domains, and the one reserved for examples.
DOMAINS = frozenset("com org net edu gov info io de fr es uk it nl eu us ca example".split())
# First digits of the large card issuers.
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
# First digits of calling codes in use.
CALLING_CODES = ("1", "20", "27", "3", "4", "5", "6", "7", "81", "82", "84", "86", "9")
# Words that announce a kind, in English, French, German and Spanish.
ANNOUNCING = {
    "email": "mail email e-mail correo courriel contact write",
    "ip": "ip address adresse host server from dirección",
    "card": "card carte karte tarjeta visa mastercard payment",
    "phone": "phone tel call fax mobile telefon téléphone teléfono",
    "local_phone": "phone tel call fax mobile telefon téléphone teléfono",
    "national_id": "ssn social security id number",
}
_ANNOUNCING = {k: re.compile(r"(?i)\b(?:" + "|".join(map(re.escape, words.split())) + r")\b") for k, words in ANNOUNCING.items()}
CONTEXT = 40


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each at sign is looked at once, so long runs of letters cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, order of kind, end) of the kinds that are always reported, sorted."""
    out = [(a, 0, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def proposals(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the other kinds that no base span touches."""
    found = [(m.start(), k, m.end()) for k, pattern in ((4, _LOCAL_PHONE), (5, _NATIONAL_ID)) for m in pattern.finditer(text)]
    return sorted(s for s in found if not any(a < s[2] and s[0] < b for a, _, b in base))


def votes(text: str, start: int, kind: int, end: int) -> int:
    """Votes of the format, gazetteer and context labelers as three bits."""
    span, name = text[start:end], KINDS[kind]
    digits = _digits(span)
    if name == "email":
        strict, listed = ".." not in span and len(span) <= 254, span.rpartition(".")[2].lower() in DOMAINS
    elif name == "ip":
        strict, listed = text[end:end + 1] != "." and text[start - 1:start] != ".", not span.startswith(("0", "255"))
    elif name == "card":
        strict, listed = len(digits) in (15, 16), digits.startswith(ISSUERS)
    elif name == "phone":
        strict, listed = span.count("(") == span.count(")") <= 1, digits.startswith(CALLING_CODES)
    elif name == "local_phone":
        # Area and exchange codes start with 2 to 9.
        strict, listed = digits[0] > "1" and digits[3] > "1", digits[1:3] != "11" and digits[3:6] != "000"
    else:
        strict, listed = "0000" != digits[-4:] and digits[3:5] != "00", not digits.startswith(("000", "666", "9"))
    announced = bool(_ANNOUNCING[name].search(text, max(0, start - CONTEXT), start))
    return int(strict) | int(listed) << 1 | int(announced) << 2


def labeler_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation-maximisation.

    ``patterns`` holds one row of 0 and 1 per pattern. Labelers are taken as
    independent given the truth; one imaginary vote each way keeps rates off 0 and 1.
    """
    truth = patterns.mean(axis=1)
    for _ in range(rounds):
        weight = np.stack([truth, 1 - truth]) * counts
        rate = ((weight[:, :, None] * patterns).sum(axis=1) + 1) / (weight.sum(axis=1)[:, None] + 2)
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        likely = share[:, None] * np.where(patterns[None] == 1, rate[:, None], 1 - rate[:, None]).prod(axis=2)
        new = likely[0] / likely.sum(axis=0)
        if np.abs(new - truth).max() < 1e-9:
            break
        truth = new
    return truth


def train_classifier(found: DataFrame) -> dict[tuple[int, int], float]:
    """Probability per (kind, votes), learned from all (kind, votes) rows of the corpus."""
    rows = found.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "votes").collect()
    if not rows:
        return {}
    bits = np.array([[r["votes"] >> b & 1 for b in range(3)] for r in rows], float)
    counts = np.array([r["n"] for r in rows], float)
    target = labeler_reliability(bits, counts)
    x = np.c_[bits, np.array([[r["kind"] == k for k in range(len(KINDS))] for r in rows], float)]
    w = np.zeros(x.shape[1])
    weight = counts / counts.sum()
    for _ in range(2000):
        p = 1 / (1 + np.exp(-np.clip((x * w).sum(axis=1), -30, 30)))
        w -= ((p - target) * weight * x.T).sum(axis=1) + 1e-4 * w
    every = [(k, v) for k in range(len(KINDS)) for v in range(8)]
    score = lambda k, v: w[3 + k] + sum(w[b] for b in range(3) if v >> b & 1)
    return {(k, v): float(1 / (1 + np.exp(-score(k, v)))) for k, v in every}


SPANS = "array<struct<start: int, kind: int, end: int, votes: int>>"


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, spans) per document; spans hold start, kind (index into ``KINDS``) and end, in order."""

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                base = base_spans(text) if text else []
                spans = sorted(base + proposals(text, base)) if text else []
                out.append([{"start": a, "kind": k, "end": b, "votes": votes(text, a, k, b)} for a, k, b in spans])
            yield pd.Series(out)

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    # Every span holds a digit or an at sign; other texts need not leave the JVM.
    worth_reading = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    found = stored(docs.select("doc_id", F.pandas_udf(scan, SPANS)(worth_reading).alias("spans")), "personal-data")
    chance = train_classifier(found.select(F.inline("spans")))
    accepted = [k * 8 + v for (k, v), p in chance.items() if k >= len(BASE_KINDS) and p >= threshold]
    return found.select("doc_id", F.filter("spans", lambda s: (s["kind"] < len(BASE_KINDS)) | (
        s["kind"] * 8 + s["votes"]).isin(accepted)).alias("spans"))


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Counts of the base kinds and the spans as text, with a digest of the base spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
