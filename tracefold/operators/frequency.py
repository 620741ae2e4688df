"""Token frequency tables: the single shuffle fed by packet rows.

Every traffic statistic of a trace is a function of how often each value of
each field occurs. So packets are flattened into tokens once, counted per
(trace, field, token) with map-side combining, and only then decoded: decoding
runs once per distinct token instead of once per token. The result is small
compared with the packet table, and every later step works on it.

Fields travel as tinyint codes (``fid``, the position in a :class:`FieldSet`),
which keeps the grouping keys narrow; names come back only in final results.

Decoded rows come in three kinds:

* ``NUMERIC`` (0): decimal or hexadecimal value in ``num``; ``key`` is NULL.
* ``TEXT`` (1): the raw token text in ``key`` (versions, raw addresses, day).
* ``ADDRESS`` (2): the decoded IPv4 value in ``num``.

``pkey`` (the window partition key) is NULL for numeric rows, so one window
partition holds one (trace, field) distribution, whose size is bounded by the
field's value domain. Text and address rows need no window results; their
``pkey`` is a hash bucket of the value, so a trace with millions of addresses
is spread over all tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.decode import decimal_value, hex_word, ipv4_value
from tracefold.functions.tokens import explode_fields, whole_cell
from tracefold.schema import ADDRESS_FIELDS, ANALYZED_FIELDS, HEX_FIELDS, TEXT_FIELDS

NUMERIC, TEXT, ADDRESS = 0, 1, 2

# Hash buckets that spread the text and address rows of one (trace, field).
SPREAD_BUCKETS = 4096

# Pseudo-fields added by the feature plan.
PACKET_FIELD = "__pkt"   # the unsplit frame_len cell: numeric means one packet
DAY_FIELD = "__day"      # the stored capture day


@dataclass(frozen=True)
class FieldSet:
    """The fields of one frequency table, in code order."""

    names: tuple[str, ...]

    def code(self, name: str) -> int:
        return self.names.index(name)

    def codes(self, names: Sequence[str]) -> list[int]:
        return [i for i, n in enumerate(self.names) if n in names]

    def is_in(self, names: Sequence[str]) -> Column:
        codes = self.codes(names)
        return F.col("fid").isin(*codes) if codes else F.lit(False)

    def name(self) -> Column:
        """The field name of the ``fid`` column."""
        return F.element_at(F.array(*[F.lit(n) for n in self.names]), F.col("fid").cast("int") + 1)


def raw_token_counts(
    packets: DataFrame,
    fields: Sequence[str] = ANALYZED_FIELDS,
    by: Sequence[str] = ("trace_id",),
    *,
    keep_null_cells: bool = False,
    with_packet_count: bool = False,
    with_day: bool = False,
) -> tuple[DataFrame, FieldSet]:
    """Frequency of every raw token text: (by..., fid, token, cnt), and the field codes."""
    extra = []
    if with_packet_count:
        extra.append((PACKET_FIELD, whole_cell("frame_len")))
    if with_day:
        extra.append((DAY_FIELD, whole_cell("trace_day")))
    fs = FieldSet(tuple(fields) + tuple(name for name, _ in extra))
    tokens = explode_fields(packets, fields, by, keep_null_cells=keep_null_cells, extra=extra, coded=True)
    return tokens.groupBy(*by, "fid", "token").agg(F.count(F.lit(1)).alias("cnt")), fs


def _variants(fs: FieldSet, token: Column) -> Column:
    """Decoded forms of one distinct token, as an array of (kind, num, key)."""

    def v(kind: int, num: Column | None, key: Column | None) -> Column:
        return F.struct(
            F.lit(kind).cast("tinyint").alias("kind"),
            (num if num is not None else F.lit(None)).cast("double").alias("num"),
            (key if key is not None else F.lit(None)).cast("string").alias("key"),
        )

    numeric = F.when(fs.is_in(HEX_FIELDS), hex_word(token).cast("double")).otherwise(decimal_value(token))
    return (
        F.when(fs.is_in(ADDRESS_FIELDS), F.array(v(TEXT, None, token), v(ADDRESS, ipv4_value(token), None)))
        .when(fs.is_in([*TEXT_FIELDS, DAY_FIELD]), F.array(v(TEXT, None, token)))
        .otherwise(F.array(v(NUMERIC, numeric, None)))
    )


def decoded_counts(raw: DataFrame, fs: FieldSet, by: Sequence[str] = ("trace_id",)) -> DataFrame:
    """Merge raw tokens of equal decoded value.

    Output columns: by..., fid, kind, pkey, key, num, cnt, where ``pkey`` is
    the window partition key described in the module docstring.
    """
    dec = raw.select(*by, "fid", "cnt", F.inline(_variants(fs, F.col("token"))))
    pkey = F.when(F.col("kind") != NUMERIC, F.pmod(F.xxhash64("key", "num"), F.lit(SPREAD_BUCKETS)))
    dec = dec.withColumn("pkey", pkey)
    # One exchange serves both the merge below and the window that follows. Its
    # partitions are as many as the session asks for: merged by their compressed
    # size, they would take over fifty times as much memory in a task.
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dec = dec.repartition(partitions, *by, "fid", "pkey")
    return dec.groupBy(*by, "fid", "kind", "pkey", "key", "num").agg(F.sum("cnt").alias("cnt"))


def with_distribution_windows(dec: DataFrame, by: Sequence[str] = ("trace_id",)) -> DataFrame:
    """Add per-distribution totals and the running count used by percentiles.

    ``wn``: kept tokens of the distribution; ``wmean``: their mean;
    ``wmax``: the largest count of one value; ``cum``: tokens with a value at
    most this row's.
    """
    valid = F.col("num").isNotNull()
    kept = F.when(valid, F.col("cnt"))
    part = Window.partitionBy(*by, "fid", "pkey")
    ordered = part.orderBy(F.col("num").asc_nulls_last())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return dec.select(
        "*",
        F.sum(kept).over(whole).alias("wn"),
        F.sum(F.when(valid, F.col("cnt") * F.col("num"))).over(whole).alias("wsum"),
        F.max(kept).over(whole).alias("wmax"),
        F.sum(kept).over(running).alias("cum"),
    ).withColumn("wmean", F.col("wsum") / F.col("wn"))


def without_windows(dec: DataFrame) -> DataFrame:
    """The window columns as NULLs, for summaries that need no distribution order."""
    return dec.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                             (("wn", "long"), ("wsum", "double"), ("wmax", "long"), ("cum", "long"), ("wmean", "double"))])


def value_frequencies(
    packets: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = ("trace_id",),
    *,
    keep_null_cells: bool = True,
    with_packet_count: bool = False,
    with_day: bool = False,
    windows: bool = True,
) -> tuple[DataFrame, FieldSet]:
    """Frequency table of the given fields (see module docstring).

    With ``windows=False`` the distribution columns are NULL and no window is
    planned: counts, sums, shares and distinct counts do not need them.
    """
    raw, fs = raw_token_counts(packets, fields, by, keep_null_cells=keep_null_cells,
                               with_packet_count=with_packet_count, with_day=with_day)
    dec = decoded_counts(raw, fs, by)
    return (with_distribution_windows(dec, by) if windows else without_windows(dec)), fs


def numeric_token(field: Column, token: Column) -> Column:
    """Decoded numeric value of a token: hexadecimal for flag words, else decimal."""
    return F.when(field.isin(*HEX_FIELDS), hex_word(token).cast("double")).otherwise(decimal_value(token))


def decoded_token_counts(
    packets: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = ("trace_id",),
    extra: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """(by..., field, token, cnt, num): raw token counts with each distinct token decoded once."""
    fs = FieldSet(tuple(fields) + tuple(name for name, _ in extra))
    tokens = explode_fields(packets, fields, by, extra=extra, coded=True)
    raw = tokens.groupBy(*by, "fid", "token").agg(F.count(F.lit(1)).alias("cnt"))
    named = raw.select(*by, fs.name().alias("field"), "token", "cnt")
    return named.withColumn("num", numeric_token(F.col("field"), F.col("token")))
