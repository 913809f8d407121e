"""Cut a corpus into shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash. It starts as
one bucket; a bucket over the byte limit splits on its next bit, the others stay.
Shards keep their documents when the corpus grows: only a shard that outgrows
the limit splits again.

The directory is worked out on byte counts per hash prefix, summed before the
shuffle. The documents themselves are read once more to be labelled and are never
gathered by shard, so shard size and skew cost no task anything.

Defined cases: a null text counts 0 bytes; an empty corpus has no shards. Rows
alike in ``doc_id`` and text share a hash and stay together; a bucket of one hash
cannot split and may exceed the limit, as may a single document longer than it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.llm.text import full_text

MAX_BYTES = 32 << 20
BITS = 64
#: Prefix length for which byte counts are kept: at most 16 million rows.
COARSE = 24


def _leading(hash_: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(hash_, BITS - bits) if bits else F.lit(0).cast("long")


def directory(hashes: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Shards as ``depth``, ``prefix`` and ``shard_bytes``.

    ``hashes`` has ``hash`` and ``n_bytes``. The first rounds split sums kept
    for each prefix of ``COARSE`` bits, a table of bounded size; single hashes
    are looked at only below prefixes that are still too large then.
    """
    sums = (F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    open_ = stored(hashes.groupBy(_leading(F.col("hash"), COARSE).alias("coarse")).agg(*sums), "prefixes")
    found = large = None
    for depth in range(BITS + 1):
        if depth == COARSE + 1:
            single = hashes.join(large, _leading(F.col("hash"), COARSE) == F.col("large"), "left_semi")
            open_ = stored(single.groupBy("hash").agg(*sums), "hashes")
        buckets = open_.groupBy(_leading(F.col("low"), depth).alias("prefix")).agg(
            F.sum("n_bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("single")
        )
        if large is not None:
            # Only halves of a bucket that was too large are buckets of their own.
            parent = F.shiftrightunsigned("prefix", 1)
            buckets = buckets.join(large, parent == F.col("large"), "left_semi")
        buckets = stored(buckets, "buckets")
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("single")
        done = buckets.filter(fits).select(F.lit(depth).alias("depth"), "prefix", "shard_bytes")
        found = done if found is None else found.unionAll(done)
        large = buckets.filter(~fits).select(F.col("prefix").alias("large"))
        if large.isEmpty():
            break
    return stored(found, "directory")


def with_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``shard`` (the shard's hash bits as text) and ``shard_bytes`` to each row.

    Columns of these three names are replaced; all others are returned unchanged.
    """
    size = F.octet_length(full_text(F.col("text"))).cast("long").alias("n_bytes")
    kept = docs.drop("n_bytes", "shard", "shard_bytes").columns
    hashed = docs.select(F.struct(*kept).alias("doc"), size, F.xxhash64("doc_id", "text").alias("shard_hash"))
    shards = directory(hashed.select(F.col("shard_hash").alias("hash"), "n_bytes"), max_bytes)
    # The directory has an entry for each value of the leading bits. A shallow
    # shard stands behind several entries, a deep one shares its entry.
    bits = max(shards.count() - 1, 0).bit_length()
    span = F.expr(f"shiftleft(1L, greatest({bits} - shard_depth, 0))")
    first = F.expr(f"IF(shard_depth <= {bits}, shiftleft(shard_prefix, {bits} - shard_depth), shiftrightunsigned(shard_prefix, shard_depth - {bits}))")
    entries = shards.select(
        F.col("depth").alias("shard_depth"),
        F.col("prefix").alias("shard_prefix"),
        "shard_bytes",
        F.when(F.col("depth") == 0, "all").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("shard"),
    ).withColumn("shard_entry", F.explode(F.sequence(first, first + span - 1)))
    own = F.expr("IF(shard_depth = 0, 0L, shiftrightunsigned(shard_hash, 64 - shard_depth))") == F.col("shard_prefix")
    found = hashed.join(entries, (_leading(F.col("shard_hash"), bits) == F.col("shard_entry")) & own)
    return found.select("doc.*", "n_bytes", "shard", "shard_bytes")
