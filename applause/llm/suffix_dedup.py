"""Remove passages that an earlier document already holds, by sorted suffixes.

A byte goes if a string of ``LENGTH`` bytes covering it also starts in a document
with a smaller ``doc_id``. To find equal strings, suffixes are sorted by their
first ``LENGTH`` bytes; equal ones then stand together. Sorting every suffix of a
corpus would shuffle it many times over, so most are settled before:

1. Each string has an *anchor*, the 16 bytes in it with the least hash. Strings
   with the same anchor stand in a row and form a *run*, about 18 of them. Equal
   strings have equal anchors wherever they are.
2. Runs are gathered by anchor as hashes. A run found whole in a smaller document
   is covered; an anchor seen with one surrounding only needs no more work.
3. The rest, where copies start, end or differ, sends its bytes once for each
   distinct run, and tasks sort the suffixes: a multikey quicksort on 8-byte
   words to a shallow depth, then blind tries for the groups that still agree.
   A trie looks only at the words where its strings part.
4. Where a common passage ends and each text goes on differently, one anchor has
   a run for every text. Beyond ``MOST_RUNS`` its strings are sent one by one and
   dealt by their own hash: equal ones still meet, and no task compares them all.

Documents are dealt into blocks of about ``BLOCK_BYTES``. A block reports each
distinct run once, so a passage that stands in every document costs one entry per
block and not one per document.

Defined cases: a null text is empty; texts under ``LENGTH`` bytes stay whole;
repeats within one document stay, as do rows sharing a ``doc_id`` among
themselves; rows without ``doc_id`` come last. ``doc_id`` must be a whole number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
BLOCK_BYTES = 12 << 20
#: Distinct runs of one anchor that one task compares.
MOST_RUNS = 1 << 14

_GRAM = 16
_STEP = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_LAST = np.iinfo(np.int64).max
#: Words compared by the quicksort before tries take over.
_SHALLOW = 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[1]
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    words = np.empty(len(data) - 7, dtype=np.uint64)
    for i in range(min(8, len(words))):
        words[i::8] = np.frombuffer(data, dtype="<u8", offset=i, count=(len(data) - i) // 8)
    return words


def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the bytes, and powers of the base and its inverse, for hashes of any stretch."""
    base = int(_ODD[0])
    size = _STEP + LENGTH + 1
    up, down = (np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))
    return _mix(np.arange(1, 257, dtype=np.uint64) * _ODD[2]), up, down


@dataclass
class Runs:
    """Runs of strings that share an anchor: where they start, how many, and their hashes."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def find_runs(data: np.ndarray, ends: np.ndarray) -> Runs:
    """The runs of documents laid end to end, each ending at one of ``ends``."""
    found = [tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))]
    values, up, down = _powers()
    for low in range(0, max(0, len(data) - LENGTH + 1), _STEP):
        piece = data[low : low + _STEP + LENGTH - 1]
        n = len(piece) - LENGTH + 1
        words = _words(piece)
        grams = _mix(words[:-8] * _ODD[0] ^ _mix(words[8:] * _ODD[2]))
        least, span, wanted = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - _GRAM + 1
        while span * 2 <= wanted:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:n], least[wanted - span : wanted - span + n])
        whole = np.ones(n, dtype=bool)
        near = ends[(ends > low) & (ends < low + len(piece) + 1)] - low
        crossing = (near[:, None] - np.arange(1, LENGTH)).ravel()
        whole[crossing[(crossing >= 0) & (crossing < n)]] = False
        at = np.flatnonzero(whole)
        if not len(at):
            continue
        place = (least[at] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)]))
        count = np.diff(np.append(first, len(at)))
        start, place = at[first], place[first]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values[piece] * up[: len(piece)])])
        stretch = (sums[start + count + LENGTH - 1] - sums[start]) * down[start]
        anchor = grams[place]
        shape = (count * 64 + place - start).astype(np.uint64)
        found.append((start + low, count, anchor, _mix(_mix(stretch ^ shape * _ODD[1]) ^ anchor)))
    return Runs(*(np.concatenate(x) for x in zip(*found, strict=True)))


@dataclass
class Block:
    """A block's documents in order of id, laid end to end, and their runs."""

    table: pa.Table
    data: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    runs: Runs
    owner: np.ndarray  # document of each run
    first: np.ndarray  # the earliest run with the same key

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        table = table.sort_by([("doc_id", "ascending")])
        texts = table.column("text").to_pylist()
        ids = table.column("doc_id").fill_null(_LAST).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(x or b"" for x in texts), np.uint8)
        ends = np.cumsum([len(x or b"") for x in texts], dtype=np.int64)
        runs = find_runs(data, ends)
        _, first, same = np.unique(runs.key, return_index=True, return_inverse=True)
        return cls(table, data, ids, ends, runs, np.searchsorted(ends, runs.start, side="right"), first[same])

    def distinct(self) -> np.ndarray:
        return np.flatnonzero(self.first == np.arange(len(self.first)))

    def strings(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each string of the runs ``at`` starts, its document's id, and its hash."""
        count = self.runs.count[at]
        starts = np.repeat(self.runs.start[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        hashes = np.zeros(len(starts), np.uint64)
        if len(starts):
            words = _words(self.data)
            for depth in (*range(0, LENGTH - 7, 8), LENGTH - 8):
                hashes = _mix(_mix(hashes) * _ODD[0] ^ words[starts + depth])
        return starts, np.repeat(self.ids[self.owner[at]], count), hashes


def _flat(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _report(buckets: int):
    """A block's distinct runs, packed by the bucket of their anchor."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        block = Block.of(table)
        at = block.distinct()
        bucket = (block.runs.anchor[at] % np.uint64(buckets)).astype(np.int64)
        at, bucket = at[order := np.argsort(bucket, kind="stable")], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        packed = [[x.tobytes() for x in np.split(values[at], cuts[1:])] if len(at) else [] for values in (block.runs.anchor, block.runs.key, block.ids[block.owner])]
        return pa.table([bucket[cuts], pa.repeat(key[0].as_py(), len(cuts)), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "block", "anchors", "keys", "ids"])

    return run


def _settle(most_runs: int):
    """Tell each block which of its runs are covered, and which must be compared, whole or split into strings."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        return _verdicts(table, most_runs)

    return run


def _verdicts(table: pa.Table, most_runs: int) -> pa.Table:
    anchors, keys, ids = (_flat(table.column(x), kind) for x, kind in (("anchors", np.uint64), ("keys", np.uint64), ("ids", np.int64)))
    blocks = np.repeat(table.column("block").to_numpy(), [len(x) // 8 for x in table.column("keys").to_pylist()])
    order = np.lexsort((ids, keys, anchors))
    anchors, keys, blocks = anchors[order], keys[order], blocks[order]
    new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    new_key = np.concatenate([[True], (keys[1:] != keys[:-1])]) | new_anchor
    group = np.cumsum(new_anchor) - 1
    distinct = np.bincount(group, weights=new_key)[group]
    compared, split = new_key & (distinct > 1) & (distinct <= most_runs), new_key & (distinct > max(1, most_runs))
    told = [(blocks[x], keys[x]) for x in (~new_key, compared, split)]
    rows = {"block": [], "covered": [], "compared": [], "split": []}
    for block in np.unique(np.concatenate([x[0] for x in told])):
        rows["block"].append(int(block))
        for name, (where, values) in zip(("covered", "compared", "split"), told, strict=True):
            rows[name].append(values[where == block].tobytes())
    return pa.table([pa.array(x, k) for x, k in zip(rows.values(), (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)], list(rows))


def _send(buckets: int):
    """The bytes of the runs that must be compared; of split ones, each distinct string as a run of one."""

    def run(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        names = ["bucket", "block", "key", "id", "count", "stretch"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        wanted, split = (_flat(told.column(x), np.uint64) for x in ("compared", "split"))
        if not len(wanted) + len(split) or not len(table):
            return pa.table([pa.array([], k) for k in kinds], names)
        block = Block.of(table)
        distinct = block.distinct()
        at = distinct[np.isin(block.runs.key[distinct], wanted)]
        starts, ids, hashes = block.strings(distinct[np.isin(block.runs.key[distinct], split)])
        # Documents stand in order of id, so the first of equal strings has the least.
        hashes, first = np.unique(hashes, return_index=True)
        start = np.concatenate([block.runs.start[at], starts[first]])
        count = np.concatenate([block.runs.count[at], np.ones(len(first), np.int64)])
        keys, ids = np.concatenate([block.runs.key[at], hashes]), np.concatenate([block.ids[block.owner[at]], ids[first]])
        data = block.data.tobytes()
        stretches = [data[a:b] for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist(), strict=True)]
        bucket = (np.concatenate([block.runs.anchor[at], hashes]) % np.uint64(buckets)).astype(np.int64)
        columns = [bucket, np.full(len(keys), key[0].as_py()), keys.view(np.int64), ids, count, stretches]
        return pa.table([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)

    return run


def equal_groups(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``LENGTH`` bytes.

    Returns their order, and for each place in it the number of its group of
    suffixes alike in all these bytes.
    """
    words = _words(np.concatenate([data, np.zeros(8, np.uint8)])).byteswap()
    depths = [*range(0, LENGTH - 7, 8), LENGTH - 8]
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    # Shallow: split every group by its next word. A group of one is done.
    for depth in depths[:_SHALLOW]:
        order, group = _split(order, group, words[starts[order] + depth])
    # Deep: each group's strings part first at some word; go there at once and split by it.
    settled = np.zeros(len(starts), bool)
    while len(open_ := np.flatnonzero(~settled)):
        heads = np.flatnonzero(np.diff(group[open_], prepend=-1))
        sizes = np.diff(np.append(heads, len(open_)))
        own = starts[order[open_]]
        parting = np.full(len(heads), len(depths))
        for i in range(len(depths) - 1, _SHALLOW - 1, -1):
            here = words[own + depths[i]]
            parting[np.logical_or.reduceat(here != np.repeat(here[heads], sizes), heads)] = i
        parting = np.repeat(parting, sizes)
        settled[open_[parting == len(depths)]] = True
        still = parting < len(depths)
        open_, own, parting = open_[still], own[still], parting[still]
        if len(open_):
            order[open_], finer = _split(order[open_], group[open_], words[own + np.array(depths)[parting]])
            group[open_] = finer
            # Groups keep their places; number them anew so that none share a number.
            group = np.cumsum(_changes(group, settled)) - 1
    return order, group


def _changes(group: np.ndarray, settled: np.ndarray) -> np.ndarray:
    changed = np.ones(len(group), bool)
    changed[1:] = (group[1:] != group[:-1]) | (settled[1:] != settled[:-1])
    return changed


def _split(order: np.ndarray, group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_ = np.lexsort((word, group))
    order, group, word = order[sorted_], group[sorted_], word[sorted_]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
    return order, np.cumsum(new) - 1


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """For each run, which of its strings start in a smaller document too."""
    stretches = table.column("stretch").to_pylist()
    ids, count = table.column("id").to_numpy(), table.column("count").to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(stretches), np.uint8)
    begins = np.cumsum([0, *map(len, stretches)][:-1])
    run = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    order, group = equal_groups(data, begins[run] + within)
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(ids[run[order]], heads)[np.cumsum(np.diff(group, prepend=-1) != 0) - 1]
    earlier = np.zeros(len(run), bool)
    earlier[order] = least < ids[run[order]]
    hit = np.flatnonzero(np.bincount(run, weights=earlier, minlength=len(count)))
    masks = [x.tobytes() for x in np.split(earlier, np.cumsum(count)[:-1])]
    return pa.table(
        [table.column("block").take(hit), table.column("key").take(hit), pa.array([masks[i] for i in hit.tolist()], pa.binary())], ["block", "key", "mask"]
    )


def _remove(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
    """Mark the covered bytes of a block's documents and cut them out."""
    names, span = ["doc_id", "n_bytes", "spans", "kept"], pa.struct([("start", pa.int64()), ("end", pa.int64())])
    if not len(table):
        return pa.table([table.column("doc_id"), *(pa.array([], k) for k in (pa.int64(), pa.list_(span), pa.binary()))], names)
    block = Block.of(table)
    runs, ids = block.runs, block.ids[block.owner]
    covered = np.isin(runs.key, _flat(told.column("covered"), np.uint64)) | (ids > ids[block.first])
    edges = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(edges, runs.start[covered], 1)
    np.add.at(edges, runs.start[covered] + runs.count[covered] + LENGTH - 1, -1)
    masks = {k: m for k, m in zip(told.column("key").to_pylist(), told.column("mask").to_pylist(), strict=True) if m}
    part = np.flatnonzero(~covered & np.isin(runs.key.view(np.int64), np.fromiter(masks, np.int64, len(masks))))
    for i in part.tolist():
        at = runs.start[i] + np.flatnonzero(np.frombuffer(masks[int(runs.key[i].view(np.int64))], bool))
        edges[at] += 1
        edges[at + LENGTH] -= 1
    starts, own, hashes = block.strings(np.flatnonzero(~covered & np.isin(runs.key, _flat(told.column("split"), np.uint64))))
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    gone = starts[(own > own[first[same]]) | np.isin(hashes.view(np.int64), np.fromiter(masks, np.int64, len(masks)))]
    np.add.at(edges, gone, 1)
    np.add.at(edges, gone + LENGTH, -1)
    rows, low, open_ = [], 0, 0
    for high in block.ends.tolist():
        depth = np.cumsum(edges[low:high], dtype=np.int32) + np.int32(open_)
        own, open_ = depth > 0, depth[-1] if len(depth) else open_
        turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
        spans = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)]
        rows.append((high - low, spans, block.data[low:high][~own].tobytes()))
        low = high
    columns = zip(*rows, strict=True)
    return pa.table(
        [block.table.column("doc_id"), *(pa.array(x, k) for x, k in zip(columns, (pa.int64(), pa.list_(span), pa.binary()), strict=True))], names
    )


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, most_runs: int = MOST_RUNS) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes of each row."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    by_block = texts.groupBy("block")
    reported = by_block.applyInArrow(_report(blocks), "bucket bigint, block bigint, anchors binary, keys binary, ids binary")
    told = reported.groupBy("bucket").applyInArrow(_settle(most_runs), "block bigint, covered binary, compared binary, split binary")
    sent = by_block.cogroup(told.groupBy("block")).applyInArrow(
        _send(4 * blocks), "bucket bigint, block bigint, key bigint, id bigint, count int, stretch binary"
    )
    found = sent.groupBy("bucket").applyInArrow(_compare, "block bigint, key bigint, mask binary")
    empty = F.lit(b"")
    verdicts = told.select("block", "covered", "split", F.lit(0).cast("bigint").alias("key"), empty.alias("mask")).unionAll(
        found.select("block", empty.alias("covered"), empty.alias("split"), "key", "mask")
    )
    return by_block.cogroup(verdicts.groupBy("block")).applyInArrow(
        _remove, f"doc_id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )
