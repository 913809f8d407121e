"""Personal data: fixed formats, then identifiers found by their context.

Emails, IP addresses, card and phone numbers are recognised by format. These
finds are the seeds of a bootstrap: the words beside them are lexical patterns
("call me on ..."), and the same words also stand beside tokens that no format
covers. Spark scores the graph of patterns and instances in a few rounds: a
pattern is as good as the share of its instances that are known or believed, an
unknown instance as good as its best pattern. Instances of confident patterns are
reported too.

Identifiers leave the scanning tasks only as hashes, and digits in context words
are masked. Patterns without enough seeds are dropped before the rounds. Counts
are summed before each shuffle, so a very common pattern is no hot spot.

Defined cases: a null text is empty; rows are judged one by one, also when they
share a ``doc_id``; repeated mentions count once towards a pattern. Positions are
code points, ends exclusive.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applause.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
MIN_SEEDS = 5
CONFIDENT = 0.8
ROUNDS = 3

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Digits are taken whole, so a long run of them is passed over once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: Longest token that can be an identifier, and how far context is looked for.
_LONGEST, _AROUND = 64, 80


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def formats(text: str) -> list[tuple[int, int, int]]:
    """Kind (position in ``KINDS``), start and end of each find, in that order."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _only_digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_only_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _unknown(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Tokens with six digits or more that no known find touches."""
    spans = sorted(x[1:] for x in known)
    free = at = 0
    for m in _DIGITS.finditer(text):
        if m.start() < free:
            continue
        before, after = text[max(free, m.start() - _LONGEST) : m.start()], text[m.start() : m.start() + _LONGEST]
        start = m.start() - len(before) + next((i + 1 for i in range(len(before) - 1, -1, -1) if before[i].isspace()), 0)
        end = m.start() + len(after.split(None, 1)[0])
        free = max(end, m.end())
        token = text[start:end]
        inner = token.strip(string.punctuation)
        start += token.find(inner) if inner else 0
        end = start + len(inner)
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if at < len(spans) and spans[at][0] < end or len(inner) >= _LONGEST or len(_only_digits(inner)) < 6:
            continue
        yield start, end


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words on either side of a span, masked."""
    before = text[max(0, start - _AROUND) : start].lower().split()[-2:]
    after = text[end : end + _AROUND].lower().split()[:2]
    masked = [_DIGITS.sub("0", " ".join("@" if "@" in x else x for x in side)) for side in (before, after)]
    return [f"{words} _" if i == 0 else f"_ {words}" for i, words in enumerate(masked) if words]


def _scan(docs: DataFrame) -> DataFrame:
    """A row per document with its ``known`` finds, and one per mention with its patterns."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    kinds = {"row": pa.int64(), "known": pa.list_(span), "kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "instance": pa.int64(), "patterns": pa.list_(pa.string())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, index = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                known = formats(text)
                rows.append((row, [dict(zip(("kind", "start", "end"), x, strict=True)) for x in known], None, None, None, None, None))
                for k, start, end in [*known, *((None, *x) for x in _unknown(text, known))]:
                    name = xxhash.xxh64_intdigest(text[start:end].lower().encode("utf-8", "replace")) - (1 << 63)
                    rows.append((row, None, k, start, end, name, _patterns(text, start, end)))
                index += [i] * (len(rows) - len(index))
                row += 1
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(kinds)
            arrays = [pa.array(x, k) for x, k in zip(columns, kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(index, pa.int64())), *arrays], ["doc_id", *kinds])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run,
        f"doc_id {kind}, row bigint, known array<struct<kind:int,start:int,end:int>>, kind int, start int, `end` int, instance bigint, patterns array<string>",
    )


def _believed(mentions: DataFrame) -> DataFrame:
    """``instance`` and ``found_kind`` of unknown tokens that confident patterns surround."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "instance", "kind").distinct()
    seeds = edges.filter(F.col("kind").isNotNull()).groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    seeds = seeds.filter(F.col("seeds") >= MIN_SEEDS)
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    patterns = stored(seeds.join(sizes, "pattern"), "patterns")
    unknown = edges.filter(F.col("kind").isNull()).select("pattern", "instance")
    graph = stored(unknown.join(patterns, "pattern"), "graph")
    sums = graph.select("pattern", "kind").distinct().withColumn("believed", F.lit(0.0))
    for _ in range(ROUNDS):
        trust = (F.col("seeds") + F.col("believed")) / F.col("instances")
        scored = graph.join(sums, ["pattern", "kind"]).withColumn("trust", trust)
        scores = stored(scored.groupBy("instance", "kind").agg(F.max("trust").alias("score")), "scores")
        sums = graph.join(scores, ["instance", "kind"]).groupBy("pattern", "kind").agg(F.sum("score").alias("believed"))
    best = scores.groupBy("instance").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.filter(F.col("best.score") >= CONFIDENT).select("instance", F.col("best.kind").alias("found_kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` (finds by format) and ``spans`` (those and the ones found by context).

    Both are arrays of ``kind`` (position in ``KINDS``), ``start`` and ``end``, in that order.
    """
    scanned = stored(_scan(docs), "mentions")
    mentions = scanned.filter(F.col("instance").isNotNull())
    unknown = mentions.filter(F.col("kind").isNull()).join(_believed(mentions), "instance")
    more = unknown.groupBy("row").agg(F.collect_list(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("more"))
    return (
        scanned.filter(F.col("instance").isNull())
        .join(more, "row", "left")
        .select("doc_id", F.array_sort("known").alias("known"), F.array_sort(F.when(F.col("more").isNull(), F.col("known")).otherwise(F.concat("known", "more"))).alias("spans"))
    )
