"""Mixing sources to target weights by weighted sampling without replacement.

A mix holds ``share`` times the words of the corpus. Sources divide it by
weight, and none may exceed ``max_epochs`` times its own size; what it leaves
goes to the others by weight. A source first enters in whole epochs. The rest
of its target is filled with documents in the order of exponential keys, divided
by the quality weight of each document (Efraimidis and Spirakis), so better
documents come first more often. The document at the end of the target is cut
there, and a source's words meet its target to the word.

Texts are read once. Sizes are summed per source and key range; only the
documents in the range where a target ends are sorted, which keeps a source that
holds much of the corpus out of a single task. Keys are hashes of id and text, so
the same input always gives the same mix.

Defined results: a null, empty or blank text has size 0 and is never taken from;
a null source is a source of its own, after all others; a null quality counts as
1, and one that is not above 0 as a millionth; of rows equal in id and text any may
hold the end of a target; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.llm.common import stored

# A word is a run of characters other than space and \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"

# Anything but letters, digits, white space and common punctuation.
SYMBOLS = r"[^\p{L}\p{N}\s.,;:'\"()-]+"

# Key ranges for each doubling of the key. No range holds more than about 1 in 40,000 documents of one quality.
RANGES = 1 << 14


def text_quality(text: str | Column) -> Column:
    """1 for prose, down to a twentieth for text with a fifth or more of symbols."""
    text = F.col(text) if isinstance(text, str) else text
    symbols = (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(1 - 5 * symbols, F.lit(0.05))


def sampling_key(quality: Column, *identity: str) -> Column:
    """Exponential variates, divided by ``quality``, from a hash of the row: smallest first."""
    # 52 bits of the hash as a number between 0 and 1, both excluded.
    even = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *identity), 12) + 0.5) / F.lit(float(1 << 52))
    weight = F.coalesce(quality.cast("double"), F.lit(1.0))
    return -F.log(even) / F.when((weight > 1e-6) & ~F.isnan(weight), weight).otherwise(F.lit(1e-6))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row per source.

    Sources take the ``weights`` in turn, in the order of their names. A source
    is full when ``level * weight`` reaches ``max_epochs`` times its size, for the
    one level at which all targets add up to the mix.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    most = F.col("source_size") * F.lit(float(max_epochs))
    shares = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "most", most)
    # Sources fill up in the order of most / weight. With the first ones full, the others share the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.least(F.sum("source_size").over(everything) * F.lit(float(share)), F.sum("most").over(everything))
    levels = shares.withColumn("level", (total - full_before) / weight_left)
    # The first source that stays below its limit sets the level for itself and all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(
        F.col("most") / F.col("weight"), F.col("level")))).over(everything)["level"]
    target = F.least(F.coalesce(open_level * F.col("weight"), F.col("most")), F.col("most"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = 2.0,
                quality: Column | None = None) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``epochs`` is how often the
    document is taken whole, ``part`` how many of its first words come on top.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        sampling_key(F.lit(None) if quality is None else quality, "doc_id", "text").alias("key"),
        F.xxhash64("text").alias("print")), "sizes")
    sized = sized.withColumn("range", F.floor(F.log2("key") * RANGES).cast("int"))

    sums = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), "size-ranges")
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sizes, weights, share, max_epochs)
                     .withColumn("epochs", epochs.cast("long"))
                     .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")),
                     "targets")

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("s", F.col("range").alias("end_range"), F.col("rest") - F.col("before")))
    plan = targets.join(ends.toDF("s", "end_range", "end_words"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")

    # One row per source; whether it is broadcast is left to its measured size.
    placed = sized.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    # No end range: the target, rounded to words, takes everything that the source has.
    past = F.coalesce(F.col("range") > F.col("end_range"), F.lit(False))
    at_end = F.col("range").eqNullSafe(F.col("end_range"))
    columns = ["doc_id", "source", "size", "source_size", "target", "epochs"]
    whole = placed.where(~at_end).select(*columns, F.when(past, F.lit(0)).otherwise(F.col("size")).alias("part"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "print").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("end_words") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cut = placed.where(at_end).select(*columns, F.greatest(F.least(left, F.col("size")), F.lit(0)).alias("part"))
    return whole.unionAll(cut).withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
