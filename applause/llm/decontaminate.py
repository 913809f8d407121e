"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW`` words (a shorter item is one
window). A window can only occur where all its shingles do, so it is enough to
look where its rarest shingle is, the *prefix* of its shingles in order of
rarity. The steps:

1. count how often each benchmark shingle occurs in the corpus;
2. take each window's rarest shingle as its prefix;
3. join document positions to windows on that shingle, keep those where the
   window fits between the document's ends, and compare the words.

To keep other positions out of the shuffle, tasks test them against a bit map of
the wanted hashes. The map has a fixed size whatever the benchmark's; a fuller
one only lets more positions through to the join, which decides.

Defined cases: a null text or one without words has no windows and no hits; items
alike in text are all reported; rows are judged one by one, also when they share
a ``doc_id``. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applause.llm.storage import numbered, stored

WINDOW = 13
SHINGLE = 5
#: A document is contaminated if hit words make up at least one in so many.
HIT_SHARE = 20
MAP_BITS = 1 << 22

#: Letters and digits count, with A to Z in lower case; other ASCII separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words."""
    own = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    n = len(own) - size + 1
    total = np.full(max(n, 0), size, dtype=np.uint64)
    for i in range(size if n > 0 else 0):
        total = (total ^ own[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``passage`` (words joined by blanks), ``length`` and ``shingles`` of each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                size = min(WINDOW, len(words))
                for at in range(len(words) - size + 1 if words else 0):
                    part = words[at : at + size]
                    hashes = shingle_hashes(part, min(SHINGLE, size)).tolist()
                    rows.append({"item_id": item, "passage": b" ".join(part).decode(), "length": size, "shingles": hashes})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("item_id", pa.string()), ("passage", pa.string()), ("length", pa.int32()), ("shingles", pa.list_(pa.int64()))])
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return items.mapInArrow(run, "item_id string, passage string, length int, shingles array<bigint>")


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """One bit for each of ``MAP_BITS`` values of the hashes in column ``hash``, as booleans.

    Spark merges the bits into words of 32; at most ``MAP_BITS / 32`` reach the driver.
    """
    at = F.pmod("hash", F.lit(MAP_BITS))
    parts = hashes.groupBy(F.floor(at / 32).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(hash, {MAP_BITS}) % 32 AS INT))")).alias("bits"))
    packed = np.zeros(MAP_BITS // 32, dtype="<u4")
    for word, bits in parts.collect():
        packed[word] = bits
    return packed


def _hits(hashes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Positions of hashes whose bit is set."""
    at = hashes & (MAP_BITS - 1)
    return np.flatnonzero(packed[at >> 5] >> (at & 31).astype(np.uint32) & 1)


def _count_shingles(docs: DataFrame, packed: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each wanted shingle occurs in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column(0):
                words = words_of(text.as_py())
                for size in sizes:
                    hashes = shingle_hashes(words, size)
                    found.append(hashes[_hits(hashes, packed)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["hash", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "hash bigint, n bigint")
    return counts.groupBy("hash").agg(F.sum("n").alias("n"))


def _positions(docs: DataFrame, packed: np.ndarray, sizes: list[int]) -> DataFrame:
    """A row for each document with its ``n_words``, and one for each place where a prefix may be.

    The latter have the shingle's ``hash``, its position ``at`` and the words
    around it, ``near``, which start at position ``low``.
    """
    names = ["row", "doc_id", "n_words", "hash", "at", "low", "near"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, index = [], []
            for i, text in enumerate(batch.column(1)):
                words = words_of(text.as_py())
                rows.append((row, len(words), None, None, None, None))
                index.append(i)
                for size in sizes:
                    hashes = shingle_hashes(words, size)
                    for at in _hits(hashes, packed).tolist():
                        low = max(0, at - WINDOW + size)
                        rows.append((row, len(words), int(hashes[at]), at, low, b" ".join(words[low : at + WINDOW]).decode()))
                        index.append(i)
                row += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            ids = batch.column(0).take(pa.array(index, pa.int64()))
            yield pa.RecordBatch.from_arrays([columns[0], ids, *columns[1:]], names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"row bigint, doc_id {kind}, n_words bigint, hash bigint, at bigint, low bigint, near string"
    )


def occurrences(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All places where a benchmark window occurs.

    Returns the documents (``row``, ``doc_id``, ``n_words``), the matches
    (``row``, ``start``, ``length``, ``passage``) and the items of each passage.
    """
    items = stored(_windows(benchmark), "windows")
    windows = items.select("passage", "length", F.posexplode("shingles").alias("offset", "hash")).distinct()
    sizes = sorted({min(SHINGLE, r.length) for r in items.select(F.least("length", F.lit(SHINGLE)).alias("length")).distinct().collect()})
    counts = stored(_count_shingles(docs, _bit_map(windows), sizes), "counts")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "offset")).alias("rarest")
    prefixes = stored(
        windows.join(counts, "hash", "left").groupBy("passage", "length").agg(rarest).select("passage", "length", "rarest.hash", "rarest.offset"),
        "prefixes",
    )
    places = stored(_positions(docs, _bit_map(prefixes), sizes), "positions")
    start = F.col("at") - F.col("offset")
    found = (
        places.filter(F.col("hash").isNotNull())
        .join(prefixes, "hash")
        .withColumn("start", start)
        .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
    )
    here = F.array_join(F.slice(F.split("near", " "), (F.col("start") - F.col("low") + 1).cast("int"), F.col("length")), " ")
    matches = found.filter((F.col("start") >= F.col("low")) & (here == F.col("passage"))).select("row", "start", "length", "passage")
    return places.filter(F.col("hash").isNull()).select("row", "doc_id", "n_words"), matches, items.select("passage", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words within a match), ``items`` (sorted ids) and ``contaminated``."""
    rows, matches, items = occurrences(docs, benchmark)
    matches = stored(matches.distinct(), "matches")
    reach = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def extend(so_far, m):
        end = F.greatest(so_far["end"], m["start"] + m["length"])
        return F.struct((so_far["n"] + end - F.greatest(so_far["end"], F.least(m["start"], end))).alias("n"), end.alias("end"))

    covered = matches.groupBy("row").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("start", "length"))), reach, extend, lambda x: x["n"]).alias("n_hit")
    )
    named = matches.select("row", "passage").distinct().join(items, "passage").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(covered.join(named, "row", "left"), "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns unchanged."""
    rows = numbered(docs)
    found = contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
    bad = found.filter("contaminated").select(F.col("doc_id").alias("row"))
    return rows.join(stored(bad, "contaminated"), "row", "left_anti").select("doc.*")
