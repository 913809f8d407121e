"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

*Near* means a large inner product. Every distinct vector becomes a node of a graph
that links it to the ``LINKS`` nearest nodes known so far. A neighbour of a neighbour
is likely to be a neighbour, so each round joins, at every node, all nodes that link
to it, and lets each pair try to better each other's links. Pairs whose links are both
old have met before and are left out. Rounds end when few links change.

A search starts from the links of the query's own node. It goes to the best nodes found
so far that it has not visited, compares itself with all that link there, and goes on
while that finds something nearer. Spark deals nodes out to blocks of about ``BLOCK``;
a block receives the vectors that link to its nodes, once each, and no more.

For inner products, vectors of unequal length get one more component that makes them
equally long, so that links lead to near vectors and not to the longest ones. Queries
have zero there, which leaves their inner products as they are.

Defined cases: vectors that are null, all zero or hold a null or non-finite component
take no part. A shorter vector is read as if zeros followed. Copies of a vector share a
node, and each of them is found. Rows may share an id; each is judged by itself. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applause.llm.storage import stored

LINKS = 48
#: Nodes that a search keeps and goes on from.
BEAM = 128
#: Nodes in a block, at most about: those compared at the start, and those whose visitors meet in one task.
BLOCK = 8192
#: Nodes that meet at one node; where more link to it, they are dealt into several meetings.
MEETING = 256
#: Links that one block may propose to a node in a round.
PROPOSED = 24
#: Rounds end once this share of links, or less, is new.
SETTLED = 0.05
MOST_ROUNDS = 12
SEARCH_ROUNDS = 3

GRAPH = "row bigint, code binary, near array<bigint>, score array<float>, fresh array<boolean>"
VISITS = "block bigint, row bigint, code binary, worst float, asks boolean, answers boolean, at array<bigint>, fresh array<boolean>"
PROPOSALS = "row bigint, near array<bigint>, score array<float>"


def _matrix(codes: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), dtype="<f4").reshape(len(codes), -1)


def _flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and for each the index of its row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def _lists(starts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def best(target: np.ndarray, near: np.ndarray, score: np.ndarray, fresh: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` best scores of each target, in order; a pair counts once, as old if it ever was."""
    order = np.lexsort((fresh, near, target))
    once = np.ones(len(order), bool)
    once[1:] = (np.diff(target[order]) != 0) | (np.diff(near[order]) != 0)
    order = order[once]
    order = order[np.lexsort((near[order], -score[order], target[order]))]
    ordered = target[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _proposals(rows: np.ndarray, target: np.ndarray, near: np.ndarray, score: np.ndarray) -> pa.Table:
    """Rows of ``PROPOSALS`` from pairs sorted by target, an index into ``rows``."""
    who, starts = np.unique(target, return_index=True)
    columns = [pa.array(rows[who]), _lists(starts, near, pa.int64()), _lists(starts, score, pa.float32())]
    return pa.Table.from_arrays(columns, ["row", "near", "score"])


def _nearest_of_all(block: pa.Table) -> pa.Table:
    """The nearest rows of the same block, for each of its rows."""
    rows, vectors = block["row"].to_numpy(), _matrix(block["code"])
    k = min(LINKS, len(rows) - 1)
    target, near, score = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.float32)]
    for low in range(0, len(rows) if k else 0, 512):
        products = vectors[low : low + 512] @ vectors.T
        own = np.arange(len(products))
        products[own, low + own] = -np.inf
        top = np.argpartition(-products, k - 1, axis=1)[:, :k]
        target.append(np.repeat(low + own, k))
        near.append(rows[top].ravel())
        score.append(np.take_along_axis(products, top, 1).ravel())
    return _proposals(rows, *map(np.concatenate, (target, near, score)))


def _meet(block: pa.Table) -> pa.Table:
    """Compare those who come to the same node of a block; propose to each who asks the best who answer."""
    rows, vectors, worst = block["row"].to_numpy(), _matrix(block["code"]), block["worst"].to_numpy()
    asks, answers = (block[c].to_numpy(zero_copy_only=False) for c in ("asks", "answers"))
    (at, who), (fresh, _) = _flat(block["at"]), _flat(block["fresh"])
    order = np.lexsort((np.random.default_rng(len(at)).random(len(at)), at))
    at, who, fresh = at[order], who[order], fresh[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    starts = np.flatnonzero(place % MEETING == 0)
    for low, high in zip(starts, np.append(starts[1:], len(at)), strict=True):
        here, new = who[low:high], fresh[low:high]
        asking, answering = asks[here], answers[here]
        left, right = here[asking], here[answering]
        products = vectors[left] @ vectors[right].T
        better = (products > worst[left][:, None]) & (new[asking][:, None] | new[answering]) & (rows[left][:, None] != rows[right])
        i, j = np.nonzero(better)
        found.append((left[i], right[j], products[i, j]))
    target, other, score = map(np.concatenate, zip(*found, strict=True))
    near = rows[other]
    keep = best(target, near, score, np.zeros(len(near), bool), PROPOSED)
    return _proposals(rows, target[keep], near[keep], score[keep])


def _visits(graph: DataFrame, blocks: int, asks: bool, answers: bool, most: int) -> DataFrame:
    """Each node with the nodes it goes to, a row for every block that it has to visit.

    Who answers goes to all its links and stays at its own node too; who only asks
    goes to its new links. ``worst`` is what a proposal must better.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            (at, who), (fresh, _), (score, _) = (_flat(batch.column(c)) for c in ("near", "fresh", "score"))
            full = np.bincount(who, minlength=len(rows)) >= most
            worst = np.full(len(rows), np.inf, np.float32)
            np.minimum.at(worst, who, score)
            worst = np.where(full, worst, -np.inf).astype(np.float32)
            if answers:
                at, who, fresh = np.append(at, rows), np.append(who, np.arange(len(rows))), np.append(fresh, np.zeros(len(rows), bool))
            else:
                at, who, fresh = at[fresh.astype(bool)], who[fresh.astype(bool)], fresh[fresh.astype(bool)]
            block = (at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % blocks
            order = np.lexsort((block, who))
            at, who, fresh, block = at[order], who[order], fresh[order], block[order]
            first = np.ones(len(at), bool)
            first[1:] = (np.diff(who) != 0) | (np.diff(block) != 0)
            starts = np.flatnonzero(first)
            own = who[starts]
            flags = [pa.array(np.full(len(own), x)) for x in (asks, answers)]
            columns = [pa.array(block[starts]), pa.array(rows[own]), batch.column("code").take(pa.array(own)), pa.array(worst[own]), *flags]
            columns += [_lists(starts, at, pa.int64()), _lists(starts, fresh.astype(bool), pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "row", "code", "worst", "asks", "answers", "at", "fresh"])

    return graph.mapInArrow(run, VISITS)


def _merged(graph: DataFrame, proposals: DataFrame, most: int) -> DataFrame:
    """``graph`` with each node's ``most`` best links out of its own and those proposed to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, who = _flat(pa.compute.list_flatten(batch.column("near")))
            owner = _flat(batch.column("near"))[1][who]
            score, fresh = (_flat(pa.compute.list_flatten(batch.column(c)))[0] for c in ("score", "fresh"))
            keep = best(owner, near, score, fresh.astype(bool), most)
            starts = np.searchsorted(owner[keep], np.arange(batch.num_rows))
            links = [_lists(starts, x[keep], kind) for x, kind in ((near, pa.int64()), (score, pa.float32()), (fresh.astype(bool), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("code"), *links], ["row", "code", "near", "score", "fresh"])

    old = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
    new = proposals.select("row", F.lit(None).cast("binary").alias("code"), "near", "score", F.transform("near", lambda _: F.lit(True)).alias("fresh"))
    lists = [F.collect_list(c).alias(c) for c in ("near", "score", "fresh")]
    return old.unionByName(new).groupBy("row").agg(F.max("code").alias("code"), *lists).mapInArrow(run, GRAPH)


def _coded(nodes: DataFrame) -> DataFrame:
    """``row`` and ``code``: components as 32-bit floats, scaled alike, and the one that evens out lengths."""
    peak = F.array_max(F.transform("vector", F.abs))
    widest, highest = nodes.agg(F.max(F.size("vector")), F.max(peak)).first()
    if widest is None:
        return nodes.select("row", F.lit(None).cast("binary").alias("code"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / highest) * (x / highest))
    longest = nodes.agg(F.max(square)).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, who = _flat(batch.column("vector"))
            scaled = np.zeros((batch.num_rows, widest + 1))
            scaled[who, np.arange(len(who)) - np.searchsorted(who, who)] = values / highest
            scaled[:, -1] = np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", scaled, scaled)))
            codes = pa.array([x.tobytes() for x in scaled.astype("<f4")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), codes], ["row", "code"])

    return nodes.select("row", "vector").mapInArrow(run, "row bigint, code binary")


def neighbour_graph(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Link each node (``row``, ``vector``) to its nearest; also returns the number of blocks."""
    coded = stored(_coded(nodes), "codes")
    full = max(1, -(-coded.count() // BLOCK))
    # Two random groupings: what is near in one is not cut off from the other.
    dealt = [coded.withColumn("block", F.pmod(F.xxhash64("row", F.lit(i)), F.lit(full))) for i in range(2)]
    start = [x.groupBy("block").applyInArrow(_nearest_of_all, PROPOSALS) for x in dealt]
    none = [F.array().cast(kind).alias(c) for c, kind in (("near", "array<bigint>"), ("score", "array<float>"), ("fresh", "array<boolean>"))]
    graph = stored(_merged(coded.select("row", "code", *none), start[0].unionAll(start[1]), LINKS), "graph")
    # Visitors meet in as many tasks as other shuffles have, or more where blocks would be too large.
    blocks = max(full, int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for _ in range(MOST_ROUNDS):
        met = _visits(graph, blocks, True, True, LINKS).groupBy("block").applyInArrow(_meet, PROPOSALS)
        graph = stored(_merged(graph, met, LINKS), "graph")
        new, links = graph.agg(F.sum(F.size(F.filter("fresh", lambda x: x))), F.sum(F.size("near"))).first()
        if (new or 0) <= SETTLED * (links or 0):
            break
    return graph, blocks


def search(graph: DataFrame, blocks: int, asking: DataFrame) -> DataFrame:
    """The nodes nearest to each node named in ``asking`` (``row``): a row with up to ``BEAM`` in ``near``."""
    index = stored(_visits(graph, blocks, False, True, LINKS).withColumn("fresh", F.transform("fresh", lambda _: F.lit(False))), "index")
    # The last component serves the graph only; a query has zero there.
    plain = F.concat(F.expr("substring(code, 1, octet_length(code) - 4)"), F.lit(b"\0\0\0\0"))
    links = {"code": plain, "near": F.concat("near", F.array("row"))}
    flags = {"score": F.transform("near", lambda _: F.lit(float("-inf")).cast("float")), "fresh": F.transform("near", lambda _: F.lit(True))}
    begin = graph.join(asking.select("row").distinct(), "row", "left_semi").withColumns(links).withColumns(flags)
    none = {c: F.slice(c, 1, 0) for c in ("near", "score", "fresh")}
    beams, to_visit = stored(begin.withColumns(none), "beams"), begin
    for _ in range(SEARCH_ROUNDS):
        visits = _visits(to_visit, blocks, True, False, BEAM)
        met = index.unionByName(visits).groupBy("block").applyInArrow(_meet, PROPOSALS)
        beams = to_visit = stored(_merged(beams, met, BEAM), "beams")
    return beams.select("row", "near")


def nearest(vectors: DataFrame, asking: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows to each row of ``vectors`` (``id``, ``vector``) for which ``asking`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the inner product of
    the original vectors; ties go to the smaller id. A row is not its own neighbour.
    """
    components = F.col("vector").cast("array<double>")
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("id", components.alias("vector"), F.coalesce(asking, F.lit(False)).alias("asking")).filter(fit)
    same = [F.xxhash64(F.lit(i), "vector").alias(f"same{i}") for i in range(2)]
    rows = stored(rows.select(F.monotonically_increasing_id().alias("own"), "*", *same), "vectors")
    node = F.min_by(F.struct("own", "vector"), "own").alias("node")
    nodes = stored(rows.groupBy("same0", "same1").agg(node).select("same0", "same1", F.col("node.own").alias("row"), "node.vector"), "nodes")
    graph, blocks = neighbour_graph(nodes)

    asked = rows.filter("asking").join(nodes.drop("vector"), ["same0", "same1"]).select("row", "own", F.col("id").alias("query_id"), F.col("vector").alias("query"))
    asked = stored(asked, "asked")
    found = search(graph, blocks, asked)
    # Rounding may swap near ties, so a few more than k nodes are scored on the original vectors.
    reach = found.select("row", F.explode(F.concat(F.array("row"), F.slice("near", 1, 2 * k))).alias("other"))
    reach = stored(reach, "reach")
    by_id = Window.partitionBy("same0", "same1").orderBy(F.col("id").asc_nulls_last(), "own")
    copies = rows.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1)
    wanted = nodes.drop("vector").join(reach.select(F.col("other").alias("row")).distinct(), "row", "left_semi")
    held = copies.join(wanted, ["same0", "same1"]).select(F.col("row").alias("other"), F.col("own").alias("own_found"), "id", "vector")
    score = F.aggregate(F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    pairs = asked.join(reach, "row").join(held, "other").filter(F.col("own") != F.col("own_found")).select("own", "query_id", "id", "own_found", score.alias("score"))
    order = Window.partitionBy("own").orderBy(F.desc("score"), F.col("id").asc_nulls_last(), "own_found")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
