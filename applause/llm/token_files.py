"""Token ids of a corpus as compressed binary files.

Documents are tokenized in order of ``doc_id``; each ends with ``END``. The files
are Parquet, so any store that Spark writes to can hold them and a repeated task
leaves no trace. A row is a chunk of whole documents:

- ``planes``: the chunk's ids, cut into blocks of ``BLOCK``. Each block's 32-bit ids
  are transposed into four byte planes (all lowest bytes, then the next...), and
  each plane is compressed with zstandard. High bytes are mostly zero and nearly
  vanish;
- the chunk index: ``part`` and ``chunk`` give its place, ``n_ids`` its length,
  ``doc_ids`` and ``lengths`` the documents in it.

Any chunk can be read alone, and any block within it.

Defined cases: a null text is empty and gives only ``END``; rows sharing a
``doc_id`` follow one another; an empty corpus gives empty files.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = 0
BLOCK = 1 << 16
#: A chunk is closed once it has so many ids.
CHUNK = 1 << 18
#: Texts are encoded together up to about so many bytes.
TOGETHER = 16 << 20
#: Distinct pieces whose ids a worker keeps from one block of texts to the next.
REMEMBERED = 1_000_000

_BLANK = r"\s\v\p{Z}\x1c-\x1f\x{85}"
_UNEVEN = f"[{_BLANK}][{_BLANK}]"
_PLAIN = f"^ ?[^{_BLANK}]+$"
#: Letters, digits and signs share no token, but for an apostrophe with the letters after it.
_LETTER, _SIGN = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
_FINER_CUTS = [f"([{_LETTER}])([0-9'{_SIGN}])", f"([0-9])(['{_LETTER}{_SIGN}])", f"([{_SIGN}])([0-9{_LETTER}])"]


class Runs(NamedTuple):
    """Stretches of one array: ``flat[start : start + length]`` for each."""

    flat: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def joined(self, places: np.ndarray, groups: np.ndarray) -> Runs:
        """The runs at ``places`` end to end, as one run from each of ``groups`` to the next."""
        lengths = self.lengths[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.flat[np.repeat(self.starts[places] - ends[:-1], lengths) + np.arange(ends[-1])]
        return Runs(flat, ends[groups[:-1]], np.diff(ends[groups]))


def _cut_words(texts: pa.Array) -> pa.Array:
    """Mark with a zero character where tokens always end: before a single blank, around a single line feed."""
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    even = pc.replace_substring(pc.replace_substring(pc.if_else(uneven, "", texts), " ", "\0 "), "\n", "\0\n\0")
    if not pc.any(uneven).as_py():
        return even
    others = pc.replace_substring_regex(pc.if_else(uneven, texts, ""), f"([^{_BLANK}]) ([^{_BLANK}])", "\\1\0 \\2")
    return pc.if_else(uneven, pc.replace_substring_regex(others, f"([^{_BLANK}])\n([^{_BLANK}])", "\\1\0\n\0\\2"), even)


def _cut_signs(words: pa.Array) -> pa.Array:
    for pattern in _FINER_CUTS:
        words = pc.replace_substring_regex(words, pattern, "\\1\0\\2")
    return words


def _distinct(marked: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces between marks, which of them stands at each place, and the first place of each text."""
    pieces = pc.split_pattern(marked, "\0")
    coded = pieces.flatten().dictionary_encode()
    firsts = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), firsts.astype(np.int64)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Words repeat, so texts are cut where tokens always end and only the distinct
    pieces go to the tokenizer. Texts that hold an added token, such as an end
    marker, or a zero character are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        # Each character of a byte-level token stands for one byte.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._forget()
        self.kept_whole = ["\0", *(x["content"] for x in json.loads(definition).get("added_tokens") or [])]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = reduce(pc.or_, (pc.match_substring(texts, x) for x in self.kept_whole))
        words, places, firsts = _distinct(_cut_words(pc.if_else(whole, "", texts)))
        pieces, inner_places, inner_firsts = _distinct(_cut_signs(words))
        flat, starts, lengths = self._look_up(pieces).joined(inner_places, inner_firsts).joined(places, firsts)
        found = [flat[a : a + n] for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for i, ids in zip(at, self._encode_whole(texts.take(pa.array(at)).to_pylist()), strict=True):
            found[i] = ids
        return found

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known, self.store = {}, Runs(np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _look_up(self, pieces: pa.Array) -> Runs:
        """Ids of distinct pieces, encoding only those not seen lately."""
        names = pieces.to_pylist()
        if len(self.known) + len(names) > REMEMBERED:
            self._forget()
        new = [i for i, x in enumerate(names) if x not in self.known]
        found = self._encode_pieces(pieces.take(pa.array(new, pa.int64())))
        more = (found.flat, found.starts + len(self.store.flat), found.lengths)
        self.known.update((names[i], at) for at, i in enumerate(new, len(self.known)))
        self.store = Runs(*(np.concatenate(x) for x in zip(self.store, more, strict=True)))
        at = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        return Runs(self.store.flat, self.store.starts[at], self.store.lengths[at])

    def _encode_pieces(self, pieces: pa.Array) -> Runs:
        """Pieces without white space inside go many to a text, one a line; byte counts tell their ids apart."""
        plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False)
        order = np.argsort(~plain, kind="stable")
        names, n = pieces.take(pa.array(order)).to_pylist(), int(plain.sum())
        lines = ["\n".join(names[i : min(i + 2000, n)]) + "\n" for i in range(0, n, 2000)]
        flat = np.concatenate([np.zeros(0, "<u4"), *self._encode_whole(lines + names[n:])])
        sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False)[order].astype(np.int64)
        begins = np.cumsum(sizes + plain[order]) - sizes - plain[order]
        token_ends = np.cumsum(self.sizes[flat])
        starts, lengths = np.empty_like(begins), np.empty_like(begins)
        starts[order] = np.searchsorted(token_ends, begins, "right")
        lengths[order] = np.searchsorted(token_ends, begins + sizes, "right") - starts[order]
        return Runs(flat, starts, lengths)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def to_planes(ids: bytes) -> list[bytes]:
    """Blocks of little-endian 32-bit ids as four compressed byte planes each."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (np.frombuffer(ids[at : at + 4 * BLOCK], np.uint8).reshape(-1, 4) for at in range(0, len(ids), 4 * BLOCK))
    return [pack(np.ascontiguousarray(block[:, k])) for block in blocks for k in range(4)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = (planes[at : at + 4] for at in range(0, len(planes), 4))
    return b"".join(np.stack([np.frombuffer(unpack(x), np.uint8) for x in block], axis=1).tobytes() for block in blocks)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Tokenize ``docs`` in order of ``doc_id`` and write the chunks to ``path``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(definition.value), TaskContext.get().partitionId(), 0
        held, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            row = [[part], [chunk], [size], [[len(x) // 4 for x in held]], [to_planes(b"".join(held))]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary())]
            columns = [pa.array(x, k) for x, k in zip(row, kinds, strict=True)]
            flat = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [*columns[:3], pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat), *columns[3:]],
                ["part", "chunk", "n_ids", "doc_ids", "lengths", "planes"],
            )

        for batch in batches:
            filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(filled // TOGETHER)) + 1).tolist(), len(batch)]
            for low, high in pairwise(cuts):
                some = batch.slice(low, high - low)
                for i, found in enumerate(encoder.encode(some.column(1))):
                    held.append(found.tobytes() + end)
                    ids.append(some.column(0).slice(i, 1))
                    size += len(found) + 1
                    if size >= CHUNK:
                        yield close()
                        held, ids, size, chunk = [], [], 0, chunk + 1
        if held:
            yield close()

    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"part int, chunk int, n_ids bigint, doc_ids array<{kind}>, lengths array<int>, planes array<binary>"
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """From the files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, chunk, ids, lengths, planes = (x[i] for x in batch.columns)
                data, ends = from_planes(planes.as_py()), np.cumsum(lengths.as_py(), dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.repeat(chunk, n), ids.values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["part", "chunk", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    documents = chunks.select("part", "chunk", "doc_ids", "lengths", "planes").mapInArrow(
        run, f"part int, chunk int, doc_id {kind}, at bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # Chunks are summed within their part; only the parts, one row each, are summed in a row.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = (Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before[0]), F.lit(0)).alias("part_start"))
    starts = chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(before[1]), F.lit(0)).alias("chunk_start")).join(parts, "part")
    return documents.join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("part_start") + F.col("chunk_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
