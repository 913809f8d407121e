"""Near-duplicate detection by SimHash fingerprints.

Each bit of a document's 64-bit fingerprint is the majority vote of its
shingles' hashes; documents link when their fingerprints differ in few bits.

Two fingerprints within ``radius`` bits, cut into ``radius + 2`` pieces, agree in
at least two pieces. So each distinct fingerprint joins one bucket for each pair
of pieces, and only buckets are searched. A bucket is compared bit-sliced: its
fingerprints are stored as 64 bit planes, one bit per fingerprint, and shifted
against themselves. One machine word then updates 64 distances at a time in
carry-save counters, and a shift is abandoned once all its distances are too
large. Buckets over ``BLOCK`` fingerprints are cut into blocks compared two by
two in separate tasks. A search returns only the links that join something new,
so a dense group gives no more links than it has members.

Defined cases: texts without a word have fingerprint zero and link like others;
equal texts share a fingerprint whatever their number, and only distinct
fingerprints are compared. Rows without ``doc_id`` take part, but never name a
component unless it has no other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applause.llm.components import components
from applause.llm.storage import numbered, stored

SHINGLE = 3
RADIUS = 3
BLOCK = 4096
SEED = 42
#: Rows compared at once; whole buckets only.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit majority of the XXH64 hashes of a text's word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed number) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def near_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near fingerprints of the same bucket, enough to connect all that are.

    Rows of a bucket stand together.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.zeros((64, (n + 63) // 64 + 1), dtype=np.uint64)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes.view(np.uint8)[:, : packed.shape[1]] = packed
    width = radius.bit_length()
    root, left, right = np.arange(n), [], []
    shift = 0
    while (shift := shift + 1) < n:
        same = bucket[shift:] == bucket[:-shift]
        if not same.any():
            break
        near = np.zeros((len(same) + 63) // 64, dtype=np.uint64)
        mask = np.packbits(same, bitorder="little")
        near.view(np.uint8)[: len(mask)] = mask
        whole, part = divmod(shift, 64)
        size = len(near)
        # Counters start so high that they overflow just beyond the radius.
        start = (1 << width) - 1 - radius
        counters = [np.full(size, np.uint64(0xFFFFFFFFFFFFFFFF if start >> k & 1 else 0)) for k in range(width)]
        for first in range(0, 64, 8):
            block = planes[first : first + 8]
            moved = block[:, whole : whole + size] >> np.uint64(part)
            if part:
                after = block[:, whole + 1 : whole + 1 + size]
                moved[:, : after.shape[1]] |= after << np.uint64(64 - part)
            for carry in block[:, :size] ^ moved:
                for k in range(width):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                near &= ~carry
            if not near.any():
                break
        else:
            a = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")[: len(same)])
            b = a + shift
            fresh = root[a] != root[b]
            a, b = a[fresh], b[fresh]
            left.append(a)
            right.append(b)
            while len(a):
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root != (up := root[root])).any():
                    root = up
                unlike = root[a] != root[b]
                a, b = a[unlike], b[unlike]
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    return join(left), join(right)


def _buckets(prints: DataFrame, radius: int) -> DataFrame:
    """``bucket`` and ``fingerprint``, for buckets of two or more; large ones cut into pairs of blocks."""
    pieces = radius + 2
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    piece = [F.expr(f"shiftrightunsigned(shiftleft(fingerprint, {low}), {64 - high + low})") for low, high in zip(cuts, cuts[1:], strict=False)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.lit(j), piece[i], piece[j]) for i, j in combinations(range(pieces), 2)))
    members = stored(prints.select("fingerprint", F.explode(keys).alias("key")), "buckets")
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    split = members.join(sizes, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return split.select("key", "fingerprint", own.alias("own"), other).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint"
    )


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``radius`` bits."""

    def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(held, batch.columns, strict=True)]
            if len(held[0]) >= CHUNK and (end := int(np.searchsorted(held[0], held[0][-1]))):
                yield held[0][:end], held[1][:end]
                held = [x[end:] for x in held]
        yield held[0], held[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, prints_ in whole_buckets(batches):
            a, b = near_pairs(prints_.view(np.uint64), bucket, radius)
            yield pa.RecordBatch.from_arrays([pa.array(prints_[a]), pa.array(prints_[b])], ["a", "b"])

    dealt = _buckets(prints, radius).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(placed.join(names, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The first row of each component by ``doc_id``, columns unchanged.

    One row stays of those that share the smallest ``doc_id``; rows without one come last.
    """
    rows = numbered(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(place.alias("doc_id"), "doc.text"), shingle, radius)
    later = found.filter(F.col("doc_id.row") != F.col("component_id.row")).select("doc_id.row")
    return rows.join(stored(later, "later"), "row", "left_anti").select("doc.*")
