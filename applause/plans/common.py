"""Loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.functions.payload import MALFORMED
from applause.operators.decode import decode_records
from applause.sources.tables import read_table


def is_counted() -> Column:
    """Records the reaction counts use: decodable objects with an event time."""
    return (F.col("state") != F.lit(MALFORMED)) & F.col("event_time").isNotNull()


def not_malformed() -> Column:
    return F.col("state") != F.lit(MALFORMED)


def records(
    spark: SparkSession,
    root: str,
    columns: list[str],
    where: Column | None = None,
    extra: tuple[str, ...] = (),
    topic: DataFrame | None = None,
) -> DataFrame:
    """Decoded topic records, one per (partition, offset), with ``columns``.

    Payloads are small in their files but take long to decode, so records are dealt
    out before that. A task then decodes a bounded number of them however large the
    files are, and the copies of a record meet without another shuffle.
    """
    if topic is None:
        topic = read_table(spark, root, "reaction_topic")
    df = decode_records(topic.repartition("partition", "offset"), extra)
    if where is not None:
        df = df.filter(where)
    keep = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
    # Copies of a record are identical, so a hash distinct over the kept
    # columns leaves one row per (partition, offset).
    return df.select(*keep).distinct()


def counted_records(spark: SparkSession, root: str, columns: list[str], topic: DataFrame | None = None) -> DataFrame:
    """Records the reaction counts use (not malformed, with an event time)."""
    return records(spark, root, columns, is_counted(), topic=topic)
