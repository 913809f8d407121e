"""How far the sources of a language differ in their use of words.

Each language keeps the terms that occur in at least ``LEAST_DOCS`` of its documents.
Every source gives each of them a smoothed share ``p``, in billionths, and two sources
differ by the sum of ``(p - q)^2 / (p + q)`` over all kept terms.

That sum is not taken term by term. Terms are numbered, and for each source and count a
bit map says which terms it has so often. ANDing two maps and counting the bits gives how
many terms have one count here and another there, which is multiplied by their distance.
Most terms have no occurrence in most sources. Those cells are never formed: they are what
the maps of the other source leave over, so they follow from the sizes of the maps.

All arithmetic is in whole numbers. Defined cases: a null text, language or source is read
as empty; a source without terms is compared like any other, with every count zero; a
language without kept terms has distances of 0; rows are judged one by one, also when they
share an id. Columns other than ``text``, ``lang`` and ``source`` are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applause.llm.storage import stored

LEAST_DOCS = 10
#: Counted terms that one task holds before it passes them on.
HELD = 1 << 19
#: Source and term pairs that are compared in one task, about.
COMPARED = 100_000
#: Cells of two lists of bit maps that are worked out at once.
CELLS = 1 << 22

#: Letters, with A to Z in lower case; other ASCII separates terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _counted(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each term in ``docs`` documents, per language and source."""

    names = ["lang", "source", "term", "n", "docs"]

    def tables(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for group, (found, within) in held.items():
            # Both counters met their terms in the same order.
            counts = [pa.array(np.fromiter(x.values(), np.int64, len(x))) for x in (found, within)]
            yield pa.RecordBatch.from_arrays([*(pa.repeat(x, len(found)) for x in group), pa.array(list(found), pa.binary()), *counts], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2), strict=True):
                terms = text.as_py().encode("utf-8", "replace").translate(LETTERS).split()
                found, within = held.setdefault((lang, source), (Counter(), Counter()))
                before = len(found)
                found.update(terms)
                within.update(dict.fromkeys(terms).keys())
                size += len(found) - before
                if size > HELD:
                    yield from tables(held)
                    held, size = {}, 0
        yield from tables(held)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(run, "lang string, source string, term binary, n bigint, docs bigint")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths: 1 at least."""
    parts = (count + 2).cast("decimal(28,0)") * F.lit(1_000_000_000)
    return 1 + F.call_function("div", parts, F.greatest(total + 2 * terms, F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _joint_cells(part: pa.Table) -> pa.Table:
    """What terms that two sources both have add to the sum, against having neither.

    ``part`` has a row (``source``, ``term``, ``n``, its share ``p``, and ``none``, the share of
    a term the source lacks) for each term and source. A bit map covers 64 terms. Terms of
    like frequency share one, since they have few counts between them.
    """
    names, source = np.unique(part["source"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    _, term = np.unique(np.array(part["term"].to_pylist(), dtype=object), return_inverse=True)
    n, p, none = (part[c].to_numpy() for c in ("n", "p", "none"))
    place = np.argsort(np.argsort(-np.bincount(term, n), kind="stable"))[term]
    order = np.lexsort((p, source, place // 64))
    source, place, p, none = source[order], place[order], p[order], none[order]
    word = place // 64
    first = np.ones(len(p), bool)
    first[1:] = (np.diff(word) != 0) | (np.diff(source) != 0) | (np.diff(p) != 0)
    starts = np.flatnonzero(first)
    maps = np.bitwise_or.reduceat(np.uint64(1) << (place % 64).astype(np.uint64), starts) if len(starts) else np.empty(0, np.uint64)
    word, source, p, none = word[starts], source[starts], p[starts], none[starts]

    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // (a + b)

    total: Counter = Counter()
    edges = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        right = slice(low, high)
        groups = np.flatnonzero(np.diff(source[right], prepend=-1))
        step = max(1, CELLS // (high - low))
        for at in range(low, high, step):
            left = slice(at, min(high, at + step))
            joint = np.bitwise_count(maps[left, None] & maps[right]).astype(np.int64)
            a, b, a0, b0 = p[left, None], p[right], none[left, None], none[right]
            cells = joint * (apart(a, b) - apart(a, b0) - apart(a0, b) + apart(a0, b0))
            rows = np.flatnonzero(np.diff(source[left], prepend=-1))
            sums = np.add.reduceat(np.add.reduceat(cells, rows, axis=0), groups, axis=1)
            for i, one in enumerate(source[left][rows].tolist()):
                for other, value in zip(source[right][groups].tolist(), sums[i].tolist(), strict=True):
                    total[one, other] += value
    pairs = [(names[i], names[j], value) for (i, j), value in total.items() if i != j]
    columns = list(zip(*pairs, strict=True)) or [()] * 3
    lang = pa.array([part["lang"][0].as_py()] * len(pairs), pa.string())
    return pa.Table.from_arrays([lang, *(pa.array(x, k) for x, k in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True))], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each apart.

    Part ``pair`` has every other source of the language as ``item``, the farthest first.
    Part ``term`` has the ``top`` terms that the source uses more than its language does.
    """
    every = Window.partitionBy("lang", "term")
    counted = stored(_counted(docs), "counts")
    with_lang = counted.withColumns({"lang_docs": F.sum("docs").over(every), "lang_n": F.sum("n").over(every)})
    kept = stored(with_lang.filter(F.col("lang_docs") >= LEAST_DOCS).drop("docs", "lang_docs"), "kept")

    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sized = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"])
    sized = stored(sized.withColumn("none", share(zero, F.col("total"), F.col("terms"))), "sources")
    shares = {"p": share(F.col("n"), F.col("total"), F.col("terms")), "q": share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))}
    used = stored(kept.join(sized, ["lang", "source"]).withColumns(shares).select("lang", "source", "term", "n", "p", "q", "none"), "shares")

    parts = max(1, used.count() // COMPARED)
    both = used.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts))).groupBy("lang", "part")
    joint = both.applyInArrow(_joint_cells, "lang string, source string, item string, value bigint")
    # Against a source that lacks them all, terms only matter by how many have each count.
    sizes = used.groupBy("lang", "source", "p", "none").agg(F.count(F.lit(1)).alias("size"))
    other = sized.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    alone = (
        sizes.join(other, "lang")
        .filter(F.col("source") != F.col("item"))
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("size") * (distance(F.col("p"), F.col("other_none")) - distance(F.col("none"), F.col("other_none")))).alias("value"))
    )
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    empty = sized.join(other, "lang").filter(F.col("source") != F.col("item"))
    empty = empty.select("lang", "source", "item", (F.col("terms") * distance(F.col("none"), F.col("other_none"))).alias("value"))
    sums = joint.unionByName(alone).unionByName(back).unionByName(empty).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    telling = used.filter(F.col("p") > F.col("q"))
    terms = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)
