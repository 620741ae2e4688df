"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns them filtered or
cleaned, with the same columns; the last returns token pieces with their place
in the training sequences. A stage's result is written before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm.common import read_table, stored
from tracefold.llm.contamination import without_benchmark_passages
from tracefold.llm.packing import pack_documents
from tracefold.llm.queries import PACKING_TOKENIZER, TOXIC_FROM, is_held_out, read_text, tokenizer_file
from tracefold.llm.secrets import mask_secrets
from tracefold.llm.simhash import fingerprint_column, group_fingerprints
from tracefold.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    return docs.where(toxicity_score(docs["text"], model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text are one document; rows without an id belong to no group.
    An id can stand for several texts, so each text is judged by itself.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), 3).alias("fingerprint"))
    order = ["doc_id", "fingerprint"]
    # Numbers in the order of the ids, one for each id and fingerprint; stored, so that they stay the same.
    numbered = stored(prints.where("doc_id is not null").distinct().repartitionByRange(*order)
                      .sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "numbered")
    others = (group_fingerprints(numbered.select(F.col("number").alias("doc_id"), "fingerprint"), max_distance=2)
              .where(F.col("component_id") < F.col("doc_id")).select(F.col("doc_id").alias("number"))
              .join(numbered, "number").select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("other_print")))
    same = (docs["doc_id"] == others["other_id"]) & (fingerprint_column(docs["text"], 3) == others["other_print"])
    return docs.join(others, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secret_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths brought up to date."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 2048."""
    return pack_documents(docs, read_text(tokenizer_file(PACKING_TOKENIZER)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("secrets", mask_secret_spans),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
