"""Secrets in texts: known formats, and strings that pass as random.

Known formats are assignments to names such as ``password``, access keys and
long hexadecimal strings. Beyond them, every unbroken string of 20 or more
characters is tested for randomness in the encoding it seems to
have (hexadecimal, base 32, letters and digits, base 64): a chi-squared test of
equal use of the alphabet, a runs test about the middle of the alphabet, and
the serial correlation of neighbouring characters. The smallest p-value,
corrected for three tests, is high for random strings and near zero for words.

How high it must be is decided per encoding and length class over all distinct
strings of the corpus: random strings spread evenly over p-values, so the upper
half tells how many there are, and the cut is the lowest at which at most
``false_rate`` of the strings above it are anything else.

All steps are built-in column expressions. Only the table of cuts, one row per
encoding and length class, is kept outside the documents.

Defined results: a null or empty text has no spans; repeated documents get equal
spans; without any random-looking string no cut exists and only known formats
are reported. Spans count code points, the end exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import stored

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the narrowest alphabet to the widest; a string has the first that holds all its characters.
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef"),
    "base32": (r"^[A-Z2-7]+$", _UPPER + "234567"),
    "upper36": (r"^[A-Z0-9]+$", _DIGITS + _UPPER),
    "lower36": (r"^[a-z0-9]+$", _DIGITS + _LOWER),
    "base62": (r"^[A-Za-z0-9]+$", _DIGITS + _UPPER + _LOWER),
    "base64": (r"^[A-Za-z0-9+/_-]+$", _DIGITS + _UPPER + _LOWER + "+/_-"),
}
SPAN = "array<struct<start: int, end: int, match: string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Start, end and text of all matches of ``pattern``, leftmost first, without overlap."""
    # The text between matches, and each match beside the text before it; behind the last match is none.
    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))),
                     lambda p: p["match"].isNotNull())

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def _normal_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    # Coefficients of the rational approximation 26.2.17 of Abramowitz and Stegun.
    series = reduce(lambda acc, c: (acc + c) * t,
                    [1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530], F.lit(0.0))
    upper = F.exp(-z * z / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, upper).otherwise(1 - upper)


def tested(spans: Column) -> Column:
    """Candidate spans with their string, encoding, length class and the p-value of the test battery.

    Each step adds fields to the ones before, so nothing is computed twice.
    """
    added = lambda spans, *fields: F.transform(spans, lambda s: reduce(
        lambda out, f: out.withField(f[0], f[1](s)), fields, s))
    table = F.create_map(*[F.lit(x) for name, (_, alphabet) in ENCODINGS.items() for x in (name, alphabet)])
    spans = added(spans, ("match", lambda s: F.regexp_replace(s["match"], "=+$", "")))
    spans = added(
        spans, ("encoding", lambda s: F.coalesce(*[F.when(s["match"].rlike(p), name) for name, (p, _) in ENCODINGS.items()])),
        # Length classes double: 20-39, 40-79, 80-159 and so on.
        ("length_class", lambda s: F.floor(F.log2(F.greatest(F.length(s["match"]), F.lit(20)) / 20.0)).cast("int")),
        ("n", lambda s: F.length(s["match"]).cast("double")))
    spans = added(spans, ("alphabet", lambda s: F.element_at(table, s["encoding"])))
    spans = added(
        spans, ("k", lambda s: F.length(s["alphabet"]).cast("double")),
        ("places", lambda s: F.transform(
            F.split(F.when(s["encoding"] == "hex", F.lower(s["match"])).otherwise(s["match"]), ""),
            lambda c: F.instr(s["alphabet"], c) - 1.0)))
    spans = added(spans, ("pairs", lambda s: F.zip_with(
        F.slice(s["places"], F.lit(1), F.size(s["places"]) - 1), F.slice(s["places"], F.lit(2), F.size(s["places"]) - 1),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")))))
    spans = added(
        spans,
        ("squares", lambda s: F.aggregate(F.array_distinct(s["places"]), F.lit(0.0), lambda total, v: total + F.pow(
            F.size(F.filter(s["places"], lambda p: p == v)).cast("double"), F.lit(2.0)))),
        ("switches", lambda s: F.size(F.filter(s["pairs"], lambda p: (p["a"] < s["k"] / 2) != (p["b"] < s["k"] / 2)))),
        ("product", lambda s: F.aggregate(s["pairs"], F.lit(0.0), lambda total, p: total + (
            p["a"] - (s["k"] - 1) / 2) * (p["b"] - (s["k"] - 1) / 2))))
    z = added(
        spans,
        # Equal use of the alphabet, against the exact mean and variance of the chi-squared statistic.
        ("uniform", lambda s: (s["squares"] * s["k"] / s["n"] - s["n"] - (s["k"] - 1))
         / F.sqrt(2 * (s["k"] - 1) * (s["n"] - 1) / s["n"])),
        ("runs", lambda s: F.abs(s["switches"] - (s["n"] - 1) / 2) / F.sqrt((s["n"] - 1) / 4)),
        ("serial", lambda s: F.abs(s["product"] * 12 / (s["k"] * s["k"] - 1)) / F.sqrt(s["n"] - 1)))
    return F.transform(z, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("token"), s["encoding"].alias("encoding"),
        s["length_class"].alias("length_class"),
        F.least(F.lit(1.0), 3 * F.least(_normal_tail(s["uniform"]), 2 * _normal_tail(s["runs"]),
                                        2 * _normal_tail(s["serial"]))).alias("p")))


def scanned(text: Column) -> Column:
    """All spans of a text by kind; those of kind ``random`` are only candidates yet."""
    text = F.coalesce(text, F.lit(""))
    value = lambda s: F.regexp_extract(s["match"], ASSIGNMENT, 2)
    return F.struct(
        F.filter(find_spans(text, ASSIGNMENT), lambda s: F.length(value(s)) >= MIN_VALUE).alias("assign"),
        find_spans(text, ACCESS_KEY).alias("access"),
        find_spans(text, HEXADECIMAL).alias("hex"),
        tested(find_spans(text, CANDIDATE)).alias("candidates"))


def randomness_cuts(candidates: DataFrame, false_rate: float = 0.05, bins: int = 50) -> DataFrame:
    """(encoding, length_class, cut) from all distinct (token, encoding, length_class, p)."""
    binned = (candidates.dropDuplicates(["token"])
              .groupBy("encoding", "length_class", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    classes = binned.groupBy("encoding", "length_class").agg(
        F.collect_list(F.struct("bin", "n")).alias("found"),
        (2 * F.sum(F.when(F.col("bin") >= bins // 2, F.col("n")).otherwise(0))).alias("random"))
    above = lambda b: F.aggregate(F.filter("found", lambda f: f["bin"] >= b), F.lit(0).cast("long"), lambda s, f: s + f["n"])
    other = lambda b: above(b) - F.col("random") * (1 - b / F.lit(float(bins)))
    good = F.filter(F.sequence(F.lit(0), F.lit(bins // 2)), lambda b: other(b) <= false_rate * above(b))
    return (classes.where("random > 0").withColumn("bin", F.try_element_at(good, F.lit(1)))
            .select("encoding", "length_class", (F.col("bin") / bins).alias("cut")).where("cut is not null"))


def _accepted(found: Column, cuts: dict[str, float]) -> Column:
    """Candidates at or above their class's cut that no known format covers."""
    if not cuts:
        return F.array().cast("array<struct<start: int, end: int>>")
    table = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])
    cut = lambda c: F.try_element_at(table, F.concat_ws(":", c["encoding"], c["length_class"].cast("string")))
    known = F.concat(found["assign"], found["access"], found["hex"])
    return F.filter(found["candidates"], lambda c: F.coalesce((c["p"] >= cut(c)) & (c["p"] >= 0.01), F.lit(False))
                    & ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))


def _spans(found: Column, cuts: dict[str, float]) -> Column:
    """Spans of all kinds as (start, order of kind, end), sorted."""
    marked = lambda spans, order: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end")))
    return F.array_sort(F.concat(*[marked(found[k], i) for i, k in enumerate(KINDS[:3])],
                                 marked(_accepted(found, cuts), 3)))


def _collected(cuts: DataFrame) -> dict[str, float]:
    # One row per encoding and length class: a few dozen, whatever the corpus.
    return {f"{r['encoding']}:{r['length_class']}": r["cut"] for r in cuts.collect()}


def find_secrets(docs: DataFrame, false_rate: float = 0.05) -> DataFrame:
    """(doc_id, spans) per document; spans hold start, kind (index into ``KINDS``) and end, in order."""
    found = stored(docs.select("doc_id", scanned(F.col("text")).alias("found")), "secret-scan")
    cuts = _collected(randomness_cuts(found.select(F.inline("found.candidates")), false_rate))
    return found.select("doc_id", _spans(F.col("found"), cuts).alias("spans"))


def mask_secrets(docs: DataFrame, false_rate: float = 0.05) -> DataFrame:
    """The documents with every secret in their texts replaced by a mask, all columns kept."""
    candidates = docs.select(F.inline(tested(find_spans(F.coalesce("text", F.lit("")), CANDIDATE))))
    cuts = _collected(randomness_cuts(candidates, false_rate))
    # The row travels as one struct beside the scan, so no column name can clash.
    rows = docs.select(F.struct("*").alias("row"), scanned(F.col("text")).alias("found"))
    rows = rows.select("row", _spans(F.col("found"), cuts).alias("spans"))
    text = F.col("row.text")

    def step(done: Column, s: Column) -> Column:
        # Overlapping spans share one mask: text is copied only from where the last span ended.
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["text"])
                        .otherwise(F.concat(done["text"], before, F.lit(MASK))).alias("text"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    new = F.when(F.size("spans") > 0, masked).otherwise(text)
    return rows.select(*[new.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts per known format and the spans as text, with a digest of those of known formats."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
