"""Mix the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected in the mix equally often. Laid end to
end, these expected copies reach from 0 to their sum; with one random offset per
source, a document is taken once for each whole number that its stretch crosses.
A source expected 0.4 times thus gives two documents of every five, evenly
spread over its order. That order runs by document size, so the words taken stay
close to the target and not only the number of documents. The offset is one of
``OFFSETS`` evenly spaced ones from a hashed start: the one whose words come nearest
to the target, which matters for sources of a few documents.

The running sum needs no single ordered pass: rows are numbered within slices of
a source, and only the slices' counts (at most ``CLASSES * SLICES`` a source) are
summed in order. A source holding most of the corpus is spread over many tasks.

Defined cases: a null text has size 0; null is a source of its own; sources
without a word have target 0 and are not taken. Repeated rows are sampled one by
one. The offset and the order come from hashes, so a rerun takes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.llm.text import WORD, full_text

#: A source is repeated at most so often.
MAX_REPEATS = 3
SLICES = 64
OFFSETS = 32


def word_count(text: Column) -> Column:
    return F.regexp_count(full_text(text), F.lit(WORD)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources the weights of ``cycle`` in turn, by code point, null last.

    One row per source is put in order, never the documents.
    """
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (at % len(cycle) + 1).cast("int")).cast("double"))


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the words of all sources by weight; add ``target``.

    ``sources`` has ``source``, ``source_size`` and ``weight``. A target stops
    at ``max_repeats`` times the source's size, and the excess goes to the others
    by weight until none is above. The result has a closed form: with sources in
    order of limit over weight, each prefix taken at its limit leaves a level for
    the rest, and the highest such level is the final one.
    """
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("level").over(everything)
    return (
        sources.withColumn("level", left / weights)
        .withColumn("target", F.least(limit, F.greatest(level, F.lit(0.0)) * F.col("weight")))
        .drop("level")
    )


def with_copies(docs: DataFrame, rates: DataFrame, size: str, key: str, seed: int = 0, name: str = "copies") -> DataFrame:
    """Add ``name``, how often the mix takes each row of ``docs``.

    ``rates`` has ``source`` and ``rate``, the expected copies of each of its
    documents. ``size`` and ``key`` name the columns that order a source's rows.
    """
    numbers = docs.select("source", F.col(size).alias("mix_size"), F.col(key).alias("mix_key"))
    starts = _slice_starts(_ordered(numbers, "mix_size", "mix_key", seed), rates)
    first = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    offsets = [F.pmod(first + F.lit(i / OFFSETS), F.lit(1.0)) for i in range(OFFSETS)]
    # Only numbers are read to choose the offsets; the rows themselves pass once.
    taken = _placed(numbers, starts, "mix_size", "mix_key", seed).groupBy("source").agg(
        (F.first("mix_rate") * F.sum("mix_size")).alias("aim"), *(F.sum(F.col("mix_size") * _copies(x)).alias(f"words_{i}") for i, x in enumerate(offsets))
    )
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"words_{i}") - F.col("aim")), x) for i, x in enumerate(offsets))))
    chosen = stored(taken.select(F.col("source").alias("mix_source"), nearest["col2"].alias("mix_offset")), "offsets")
    placed = _placed(docs, starts, size, key, seed).join(chosen, F.col("source").eqNullSafe(F.col("mix_source")))
    return placed.select(*docs.columns, _copies(F.col("mix_offset")).cast("int").alias(name))


def _copies(offset: Column) -> Column:
    """How many whole numbers a row's stretch crosses after ``offset``."""
    at = F.col("mix_start") + F.col("mix_at")
    return F.least(F.floor(offset + F.col("mix_rate") * (at + 1)) - F.floor(offset + F.col("mix_rate") * at), F.ceil("mix_rate"))


def _ordered(docs: DataFrame, size: str, key: str, seed: int) -> DataFrame:
    """Size classes grow by an eighth of a doubling; within one, a hash deals rows into slices."""
    return docs.withColumns(
        {
            "mix_class": F.floor(8 * F.log2(F.col(size) + F.lit(1.0))).cast("int"),
            "mix_hash": F.xxhash64(F.lit(seed), F.col(key)),
        }
    ).withColumn("mix_slice", F.pmod("mix_hash", F.lit(SLICES)).cast("int"))


def _slice_starts(order: DataFrame, rates: DataFrame) -> DataFrame:
    """For each slice, how many rows of its source come before it, and the source's rate."""
    slices = order.groupBy("source", "mix_class", "mix_slice").agg(F.count("*").alias("mix_rows"))
    before = Window.partitionBy("source").orderBy("mix_class", "mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("mix_start", F.coalesce(F.sum("mix_rows").over(before), F.lit(0))).join(
        rates.select(F.col("source").alias("rate_source"), F.col("rate").alias("mix_rate")), F.col("source").eqNullSafe(F.col("rate_source"))
    )
    named = starts.select(F.col("source").alias("s"), F.col("mix_class").alias("c"), F.col("mix_slice").alias("l"), "mix_start", "mix_rate")
    return stored(named, "slices")


def _placed(docs: DataFrame, starts: DataFrame, size: str, key: str, seed: int) -> DataFrame:
    """Add each row's place in its slice, ``mix_at``, and what ``starts`` has for the slice."""
    within = Window.partitionBy("source", "mix_class", "mix_slice").orderBy("mix_hash", size, key)
    return _ordered(docs, size, key, seed).withColumn("mix_at", F.row_number().over(within) - 1).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("mix_class") == F.col("c")) & (F.col("mix_slice") == F.col("l"))
    )


def plan_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """For each document its ``size``, its source's size and target, and ``copies``."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = _rates(sized, "size")
    aims = sources.select(F.col("source").alias("s"), "source_size", "target")
    return with_copies(sized, sources, "size", "doc_id", seed).join(aims, F.col("source").eqNullSafe(F.col("s"))).drop("s")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("doc"))
    taken = with_copies(rows, _rates(rows, "size"), "size", "doc_id", seed).filter(F.col("copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def _rates(sized: DataFrame, size: str) -> DataFrame:
    """Size, target and expected copies per document of each source."""
    sources = targets(cycled_weights(sized.groupBy("source").agg(F.sum(size).alias("source_size"))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return stored(sources.withColumn("rate", rate), "sources")
