"""Draw the documents that look most like a target set, by hashed word n-grams.

Features are all runs of 1 to ``longest`` words, joined by one blank, and fall into
buckets by their CRC-32. A bucket gains what its share in the target exceeds its share
in the corpus by, as a logarithm; a document's weight is the mean gain of its features.
Adding Gumbel noise and taking the highest sums draws without replacement, with odds in
proportion to the exponential of the weight.

A text is read once, as words joined by single blanks. Only the running CRC before and
after each word is kept. CRCs are linear over GF(2), so that of any run of words follows
from two of these: shift the one before the run past the run's length, and cancel it
from the one after.

Defined cases: a null text, or one without words, has no features and weight 0; a null
``doc_id`` is read as empty where the noise is seeded; rows that share an id share their
noise and are ranked in any order among equals. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applause.llm.decontaminate import words_of
from applause.llm.storage import stored

BUCKETS = 10_000
#: The polynomial of CRC-32, lowest power first.
POLYNOMIAL = 0xEDB88320
WORD_WITH_BLANK = re.compile(rb" [^ ]+")


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given as a table for each of their four bytes."""
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def _tables(images: np.ndarray) -> np.ndarray:
    """Tables of the linear map that sends bit ``i`` to ``images[i]``."""
    bits = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.stack([np.bitwise_xor.reduce(bits.astype(np.uint32) * images[at : at + 8], axis=1) for at in range(0, 32, 8)])


def _shifts() -> list[np.ndarray]:
    """Maps that shift a CRC past 1, 2, 4, ... bytes: each is the one before, applied twice."""
    images = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        images = images >> np.uint32(1) ^ (images & np.uint32(1)) * np.uint32(POLYNOMIAL)
    maps = []
    for _ in range(32):
        maps.append(_tables(images))
        images = _apply(maps[-1], images)
    return maps


SHIFTS = _shifts()
BLANK = np.uint32(zlib.crc32(b" "))


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC shifted past so many bytes."""
    crcs = crcs.copy()
    for i in range(int(lengths.max(initial=0)).bit_length()):
        odd = np.flatnonzero(lengths >> i & 1)
        crcs[odd] = _apply(SHIFTS[i], crcs[odd])
    return crcs


def run_crcs(words: list[bytes], longest: int) -> np.ndarray:
    """The CRC-32 of every run of 1 to ``longest`` words joined by a blank."""
    pieces = WORD_WITH_BLANK.findall(b" " + b" ".join(words))
    after = np.fromiter(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=0), np.uint32, len(pieces) + 1)
    ends = np.fromiter(accumulate(map(len, pieces), initial=0), np.int64, len(pieces) + 1)
    before = _apply(SHIFTS[0], after[:-1]) ^ BLANK
    found = []
    for n in range(1, min(longest, len(pieces)) + 1):
        first = before[: len(pieces) - n + 1]
        lengths = ends[n:] - ends[: len(first)] - 1
        found.append(after[n:] ^ shifted(first, lengths))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``, the packed bucket of each feature."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, packed = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                packed.append((run_crcs(words, longest) % buckets).astype("<u4" if buckets > 1 << 16 else "<u2").tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "features"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, n_words bigint, features binary")


def _histogram(features: DataFrame, buckets: int) -> list[int]:
    """How many features fall into each bucket; Spark sends the driver one row a bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                counts += np.bincount(np.frombuffer(packed.as_py(), "<u4" if buckets > 1 << 16 else "<u2"), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    found = features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths by which each bucket's share is larger in the target, as a logarithm, rounded down."""
    here, there = sum(corpus) + len(corpus), sum(target) + len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * here / ((s + 1) * there))) for s, t in zip(corpus, target, strict=True)], np.int64)


def _weights(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``features`` with ``n_features`` and ``weight`` in place of the packed buckets."""
    wide = "<u4" if len(gain) > 1 << 16 else "<u2"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gain[np.frombuffer(x.as_py(), wide)] for x in batch.column("features")]
            sizes = pa.array([len(x) for x in found], pa.int64())
            weights = pa.array([int(x.sum()) // max(1, len(x)) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), sizes, weights], ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths, rounded down, that depends on the seed and the id only."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the best ``percent`` of the eligible rows.

    Scores are whole numbers within some ten thousands, so their counts are a small table
    that gives the number of rows above each score. Rows are only sorted within a score.
    """
    counts = scored.filter("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    quota = counts.agg(F.floor(F.sum("n") * percent / 100)).scalar()
    steps = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above")).filter(F.col("above") < quota)
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    drawn = scored.filter("eligible").join(steps, "score").select("row", (F.col("above") + F.row_number().over(within)).alias("rank"))
    return scored.join(drawn.filter(F.col("rank") <= quota), "row", "left")


def resample(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` (``text``) and draw ``percent`` of them.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    is null where a document was not drawn. Those under ``least_words`` words never are.
    """
    features = stored(_features(docs, longest, buckets), "features")
    wanted = _features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    weighed = _weights(features, gains(_histogram(features, buckets), _histogram(wanted, buckets)))
    scored = weighed.select(
        F.monotonically_increasing_id().alias("row"),
        "*",
        (F.col("weight") + gumbel(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    return _ranked(stored(scored, "scores"), percent).drop("row", "eligible")
