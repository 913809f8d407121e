"""The corpus jobs over whole tables, each a function of ``(spark, root)``.

They apply an operator with its usual settings to ``<root>/documents.parquet``
(or the table named) and return one row per document with compact results:
counts, and digests of the longer outputs, by which two runs can be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm import (
    chat,
    decontaminate,
    divergence,
    language,
    mixing,
    neighbours,
    pii,
    quality,
    resample,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
)
from applause.llm.storage import read
from applause.session import shared_dir


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality.judge(read(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by target weights takes."""
    plan = mixing.plan_mix(read(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, with the bytes of both."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return sharding.with_shards(docs).drop("text")


def chat_training_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that prefixes no longer one, rendered for training."""
    return chat.render(read(spark, root, "conversations"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = decontaminate.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    found = pii.personal_data(read(spark, root, "documents"))
    names = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def counted(i: int) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == i)).cast("long").alias(f"n_{pii.KINDS[i]}")

    counts = [counted(i) for i in range(len(pii.KINDS))]
    more = (F.size("spans") - F.size("known")).cast("long").alias("n_by_context")
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"), more)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and read back each document's place and checksum.

    ``tokenizer`` is a byte-level BPE definition; by default ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names.
    """
    path = f"{shared_dir(spark)}/applause/corpus/tokens-{uuid.uuid4().hex}"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read(spark, root, "documents"), tokenizer, path)
    return token_files.read_documents(spark, path)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed."""
    found = suffix_dedup.remove_repeats(read(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and a draw of a tenth by that."""
    drawn = resample.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return divergence.divergence(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
