"""From raw documents to training shards, in five steps.

``run(spark, root)`` reads ``<root>/documents.parquet`` and applies the stages
in order. Each works on all that the one before it kept; its result is written
to the shared folder before the next one starts, so a stage that fails can be
repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from applause.llm import decontaminate, mixing, quality, sharding, simhash
from applause.llm.storage import read, stored


def reject_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat passages of ``<root>/benchmark.parquet``."""
    return decontaminate.keep_clean(docs, read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Label each row with a shard of bounded size."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality rules", reject_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    return docs
