"""Corpus queries over a folder of tables: ``fn(spark, folder) -> DataFrame``.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import personal, repeats, secrets
from tracefold.llm.common import read_table
from tracefold.llm.contamination import contaminated_documents
from tracefold.llm.mixing import mix_sources, text_quality
from tracefold.llm.neighbours import nearest_neighbours
from tracefold.llm.packing import pack_documents
from tracefold.llm.phrases import collocations, count_phrases
from tracefold.llm.simhash import near_duplicates
from tracefold.llm.toxicity import fit_toxicity, toxicity_score
from tracefold.llm.wordpiece import read_vocabulary, token_counts

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.3


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector"), (F.col("vec_id") % 20 == 0).alias("is_query"))
    return nearest_neighbours(vectors, k=20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: known formats and strings that pass randomness tests."""
    return secrets.secret_digests(secrets.find_secrets(read_table(spark, folder, "documents")))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    spec = read_text(tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(read_table(spark, folder, "documents"), spec, keep_ids=False).drop("ids")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: e-mail and IP addresses, card and phone numbers, and what labelers agree on."""
    return personal.personal_data_digests(personal.find_personal_data(read_table(spark, folder, "documents")))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens per document, to size a training run."""
    vocabulary = read_vocabulary(tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))
    return token_counts(read_table(spark, folder, "documents"), vocabulary)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    return repeats.kept_digests(repeats.without_repeats(read_table(spark, folder, "documents"), length=50))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the edits of each occurrence."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes of each document: 1.5 times the corpus, sources weighted 3, 1 and 2 in turn."""
    mixed = mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2,
                        quality=text_quality("text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs", "part")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language, among those that occur 100 times."""
    return collocations(count_phrases(read_table(spark, folder, "documents"), longest=5, min_count=100), top=2000)
