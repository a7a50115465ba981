"""Nearest neighbours by inner product, found on a neighbour graph.

NN-descent builds the graph: every vector starts with the best partners from the leaves of a
few random projection trees, then learns of better ones from the neighbours of its
neighbours, until hardly any list of neighbours changes. Queries walk the graph greedily:
the best vectors found so far show their own neighbours, until the best ones have all been
asked. Vectors meet through Spark joins, never all against all; a leaf holds a bounded
number of them, however large the table is.

Vectors and lists of neighbours travel as the bytes of their arrays, which Spark moves without
looking at the elements. A vector found by a query is scored where it lies, so a query's
vector travels to each part of the table once a round, not once a pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.llm.common import read_table, stage

# Lists of one node's neighbours, best first: their ids, scores, and whether they are new.
LISTS = "node long, near binary, score binary, fresh binary"
LEVELS_AT_ONCE = 12
PART_ROWS = 200_000
ROUNDING = 1e-4  # more than single precision can move a score, relative to the longest vectors


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part.

    Left out are null, empty and zero vectors, and those with null or non-finite components.
    Of rows with the same vec_id the least vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = table.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    return stage(good.groupBy("vec_id").agg(F.min("embedding").alias("vector")), "vectors")


def packed(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Stretches of an array that begin at ``starts``, as bytes."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.BinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, one after the other, and how many each row has."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(0, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return raw.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def matrix(column: pa.BinaryArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return unpacked(column, np.float32)[0].reshape(len(column), -1)


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """``node`` and its ``vector`` in single precision."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            starts = np.arange(batch.num_rows) * (values.size // max(batch.num_rows, 1))
            yield pa.RecordBatch.from_arrays([batch.column("node"), packed(values, starts)], ["node", "vector"])

    return vectors.select("node", "vector").mapInArrow(pack, "node long, vector binary")


def first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of a stream sorted by ``key``, in batches that cut no group of equal keys."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        start = int(np.searchsorted(values, values[-1]))
        if rest and (start or rest[0].column(key)[0].as_py() != values[0]):
            yield pa.concat_batches([*rest, batch.slice(0, start)])
            rest = []
        elif start:
            yield batch.slice(0, start)
        rest.append(batch.slice(start))
    if rest:
        yield pa.concat_batches(rest)


def by_key(rows: DataFrame, key: str, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str, *order: str) -> DataFrame:
    """Apply ``work`` to batches of whole groups of ``key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, key):
            yield from work(batch)

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Planes and thresholds of a binary tree, each split at the median between two vectors."""
    planes, limits = np.zeros((2**depth - 1, sample.shape[1]), np.float32), np.zeros(2**depth - 1, np.float32)
    regions = {0: np.arange(len(sample))}
    for at in range(2**depth - 1):
        inside = regions.pop(at)
        a, b = rng.choice(inside if inside.size else len(sample), 2)
        planes[at] = sample[a] - sample[b]
        side = sample[inside] @ planes[at]
        limits[at] = np.median(side) if side.size else 0.0
        regions[2 * at + 1], regions[2 * at + 2] = inside[side <= limits[at]], inside[side > limits[at]]
    return planes, limits


def descend_tree(vectors: np.ndarray, planes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Number of the region below a tree that each vector falls into."""
    at = np.zeros(len(vectors), np.int64)
    for _ in range((len(limits) + 1).bit_length() - 1):
        at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, planes[at]) > limits[at])
    return at - len(limits)


def split_leaf(vectors: np.ndarray, most: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Places of the vectors in parts of at most ``most``, halved by planes between two of their own."""
    parts = [np.arange(len(vectors))]
    while parts:
        inside = parts.pop()
        if len(inside) <= most:
            yield inside
            continue
        a, b = rng.choice(inside, 2, replace=False)
        order = np.argsort(vectors[inside] @ (vectors[a] - vectors[b]), kind="stable")
        parts += [inside[order[:len(inside) // 2]], inside[order[len(inside) // 2:]]]


def best_partners(nodes: np.ndarray, vectors: np.ndarray, count: int) -> pa.RecordBatch:
    """For each of some vectors, the ``count`` others with the largest inner product."""
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    count = min(count, len(nodes) - 1)
    best = np.argpartition(-products, max(count - 1, 0), axis=1)[:, :count]
    starts = np.arange(len(nodes)) * count
    return pa.RecordBatch.from_arrays([
        pa.array(nodes), packed(nodes[best].ravel(), starts), packed(np.take_along_axis(products, best, axis=1).ravel(), starts),
        packed(np.ones(best.size, bool), starts)], ["node", "near", "score", "fresh"])


def best_edges(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best distinct partners of each node, best first, from several lists.

    An edge is ``fresh`` if no older list has it.
    """
    def merge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        near, sizes = unpacked(batch.column("near"), np.int64)
        score, fresh = unpacked(batch.column("score"), np.float32)[0], unpacked(batch.column("fresh"), bool)[0]
        node = np.repeat(batch.column("node").to_numpy(), sizes)
        order = np.lexsort((-score, near, node))
        new = np.append(True, (node[order][1:] != node[order][:-1]) | (near[order][1:] != near[order][:-1]))[:order.size]
        starts = np.flatnonzero(new)
        fresh_all = np.logical_and.reduceat(fresh[order], starts) if order.size else fresh
        order = order[starts]
        again = np.lexsort((near[order], -score[order], node[order]))
        order, fresh_all = order[again], fresh_all[again]
        heads = first_of_each(node[order])
        place = np.arange(order.size) - np.repeat(heads, np.diff(np.append(heads, order.size)))
        order, fresh_all = order[place < count], fresh_all[place < count]
        heads = first_of_each(node[order])
        yield pa.RecordBatch.from_arrays([
            pa.array(node[order][heads]), packed(near[order], heads), packed(score[order], heads), packed(fresh_all, heads)],
            ["node", "near", "score", "fresh"])

    return by_key(found, "node", merge, LISTS)


def deal_to_leaves(nodes: DataFrame, total: int, trees: int, leaf_size: int, sample_rows: int, seed: int) -> DataFrame:
    """``leaf``, ``node`` and ``vector`` for each tree; leaves hold about ``leaf_size`` vectors.

    The first levels are fitted on about ``sample_rows`` vectors. Larger tables need more levels:
    those are fitted on samples of each region, for all regions at once.
    """
    levels = math.ceil(math.log2(max(total / leaf_size, 1)))
    share = min(1.0, sample_rows / max(total, 1))
    chosen = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000).select("vector").toArrow()
    sample = np.concatenate([matrix(chunk) for chunk in chosen["vector"].chunks]) if chosen.num_rows else np.zeros((0, 1), np.float32)
    depth = min(levels, LEVELS_AT_ONCE, max(len(sample) // 4, 1).bit_length() - 1)
    trees = trees if levels else 1
    grown = [grow_tree(sample, depth, np.random.default_rng([seed, tree])) if depth else None for tree in range(trees)]
    schema = "leaf long, node long, vector binary"

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector")) if batch.num_rows and depth else None
            for tree, planes in enumerate(grown):
                region = descend_tree(vectors, *planes) if vectors is not None else np.zeros(batch.num_rows, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(region * trees + tree), batch.column("node"), batch.column("vector")],
                                                 ["leaf", "node", "vector"])

    rows = nodes.select("node", "vector").mapInArrow(route, schema)
    while depth < levels:
        more = min(levels - depth, LEVELS_AT_ONCE)
        share = min(1.0, 8 * 2**(depth + more) / total)

        def grow(batch: pa.RecordBatch, more: int = more) -> Iterator[pa.RecordBatch]:
            leaves = batch.column("leaf").to_numpy()
            for first, last in zip(starts := first_of_each(leaves), np.append(starts[1:], len(leaves)), strict=True):
                planes, limits = grow_tree(matrix(batch.column("vector").slice(first, last - first)), more,
                                           np.random.default_rng([seed, int(leaves[first])]))
                yield pa.RecordBatch.from_arrays([pa.array([leaves[first]]), pa.array([planes.tobytes()]), pa.array([limits.tobytes()])],
                                                 ["leaf", "planes", "limits"])

        def split(batches: Iterator[pa.RecordBatch], more: int = more) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, region = matrix(batch.column("vector")) if batch.num_rows else None, np.zeros(batch.num_rows, np.int64)
                leaves = batch.column("leaf").to_numpy()
                for leaf in np.unique(leaves):
                    inside = np.flatnonzero(leaves == leaf)
                    planes, limits = (np.frombuffer(batch.column(c)[int(inside[0])].as_py() or b"", np.float32) for c in ("planes", "limits"))
                    if limits.size:
                        region[inside] = descend_tree(vectors[inside], planes.reshape(limits.size, -1), limits)
                yield pa.RecordBatch.from_arrays([pa.array((leaves // trees * 2**more + region) * trees + leaves % trees),
                                                  batch.column("node"), batch.column("vector")], ["leaf", "node", "vector"])

        sampled = rows.where(F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(1_000_000)) < share * 1_000_000)
        planes = by_key(sampled, "leaf", grow, "leaf long, planes binary, limits binary")
        rows = rows.join(planes, "leaf", "left").mapInArrow(split, schema)
        depth += more
    return rows


def first_edges(nodes: DataFrame, total: int, count: int, trees: int, leaf_size: int, sample_rows: int, seed: int) -> DataFrame:
    """Partners from the leaves of random projection trees."""
    def pair(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        leaves = batch.column("leaf").to_numpy()
        for first, last in zip(starts := first_of_each(leaves), np.append(starts[1:], len(leaves)), strict=True):
            members, vectors = batch.column("node").to_numpy()[first:last], matrix(batch.column("vector").slice(first, last - first))
            for part in split_leaf(vectors, 2 * leaf_size, np.random.default_rng([seed, int(leaves[first])])):
                yield best_partners(members[part], vectors[part], count)

    return by_key(deal_to_leaves(nodes, total, trees, leaf_size, sample_rows, seed), "leaf", pair, LISTS, "node")


def same_for_all(near: str, fresh: bool) -> Column:
    """The ``fresh`` list for a list of neighbours that are all new, or all old."""
    return F.unhex(F.repeat(F.lit("01" if fresh else "00"), F.floor(F.length(near) / 8).cast("int")))


def count_fresh(edges: DataFrame) -> tuple[int, int]:
    """Number of edges, and of those that are new."""
    marks = F.hex("fresh")
    return edges.agg(F.coalesce(F.sum(F.length("fresh")), F.lit(0)),
                     F.coalesce(F.sum(F.length(F.replace(marks, F.lit("0"), F.lit("")))), F.lit(0))).first()


def descend(graph: DataFrame, nodes: DataFrame, count: int, meeting: int) -> DataFrame:
    """One NN-descent step: the neighbours of each node, in both directions, meet each other.

    ``meeting`` bounds how many of the best neighbours come from either direction. Where none
    of them is fresh, they have met before and do not meet again.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, sizes = unpacked(batch.column("near"), np.int64)
            chosen = np.arange(near.size) - np.repeat(np.cumsum(sizes) - sizes, sizes) < meeting
            columns = [np.repeat(batch.column("node").to_numpy(), sizes), near, unpacked(batch.column("score"), np.float32)[0],
                       unpacked(batch.column("fresh"), bool)[0]]
            yield pa.RecordBatch.from_arrays([pa.array(column[chosen]) for column in columns], ["node", "near", "score", "fresh"])

    def last_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only partners better than the last one of a full list can enter it."""
        for batch in batches:
            score, sizes = unpacked(batch.column("score"), np.float32)
            least = np.where(sizes >= count, score[np.cumsum(sizes) - 1], -np.inf).astype(np.float32) if score.size else np.full(sizes.size, -np.inf, np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(least)], ["node", "least"])

    ahead = graph.mapInArrow(nearest, "node long, near long, score float, fresh boolean")
    closest = Window.partitionBy("near").orderBy(F.desc("score"), "node")
    back = ahead.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= meeting)
    members = ahead.select(F.col("node").alias("host"), F.col("near").alias("node"), "fresh").union(
        back.select("near", "node", "fresh")).repartition("host").groupBy("host", "node").agg(F.max("fresh").alias("fresh"))
    members = members.withColumn("fresh", F.max("fresh").over(Window.partitionBy("host"))).where("fresh")
    known = nodes.join(graph.mapInArrow(last_scores, "node long, least float"), "node", "left").select(
        "node", "vector", F.coalesce("least", F.lit(float("-inf"))).cast("float").alias("least"))

    def meet(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hosts, node, vectors = batch.column("host").to_numpy(), batch.column("node").to_numpy(), matrix(batch.column("vector"))
        starts = first_of_each(hosts)
        sizes = np.diff(np.append(starts, len(hosts)))
        group = np.repeat(np.arange(len(starts)), sizes)
        seat = np.arange(len(hosts)) - starts[group]
        table = np.zeros((len(starts), sizes.max(), vectors.shape[1]), np.float32)
        names = np.zeros(table.shape[:2], np.int64)
        least = np.full(table.shape[:2], np.inf, np.float32)
        table[group, seat], names[group, seat], least[group, seat] = vectors, node, batch.column("least").to_numpy()
        products = table @ table.transpose(0, 2, 1)
        taken = np.arange(sizes.max()) < sizes[:, None]
        at, one, other = np.nonzero((products > least[:, :, None]) & taken[:, None, :] & ~np.eye(sizes.max(), dtype=bool))
        # Partners of the same node from all hosts of the batch travel in one list.
        gained = names[at, one]
        order = np.argsort(gained, kind="stable")
        heads = first_of_each(gained[order])
        at, one, other = at[order], one[order], other[order]
        yield pa.RecordBatch.from_arrays([
            pa.array(gained[order][heads]), packed(names[at, other], heads), packed(products[at, one, other], heads),
            packed(np.ones(order.size, bool), heads)], ["node", "near", "score", "fresh"])

    met = by_key(members.select("host", "node").join(known, "node"), "host", meet, LISTS)
    return best_edges(graph.select("node", "near", "score", same_for_all("near", False).alias("fresh")).union(met), count)


def inner_product(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def score_in_parts(asked: DataFrame, nodes: DataFrame, parts: int) -> DataFrame:
    """``query``, ``near`` and ``score`` for the nodes in ``near`` of each row of ``asked``.

    ``asked`` has the query's vector as ``wanted``. Every part of the nodes reads its own vectors
    first and keeps them; the queries then stream past.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (query, near) in enumerate(zip(batch.column("query").to_pylist(), batch.column("near").to_pylist(), strict=True)):
                ids = np.frombuffer(near, np.int64)
                order = np.argsort(home := ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(parts), kind="stable")
                heads = first_of_each(home[order])
                if heads.size:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(home[order][heads].astype(np.int64)), pa.array([query] * heads.size, pa.int64()),
                        packed(ids[order], heads), batch.column("wanted").take(pa.array([i] * heads.size))], ["part", "query", "near", "vector"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array((ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(parts)).astype(np.int64)),
                pa.nulls(ids.size, pa.int64()), packed(ids, np.arange(ids.size)), batch.column("vector")], ["part", "query", "near", "vector"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, vectors, index = None, [], [], None
        for batch in batches:
            found = []
            where, queries = batch.column("part").to_numpy(), batch.column("query")
            changes = np.flatnonzero(np.append(True, (where[1:] != where[:-1]))) if batch.num_rows else []
            for first, last in zip(changes, np.append(changes[1:], batch.num_rows).astype(int), strict=True):
                if where[first] != part:
                    part, ids, vectors, index = where[first], [], [], None
                own = queries.slice(first, last - first).null_count
                rows = batch.slice(first, last - first)
                if own:
                    ids.append(unpacked(rows.column("near").slice(0, own), np.int64)[0])
                    vectors.append(matrix(rows.column("vector").slice(0, own)))
                if own == rows.num_rows:
                    continue
                if index is None:
                    order = np.argsort(names := np.concatenate(ids))
                    index = names[order], np.concatenate(vectors)[order]
                asking = rows.slice(own)
                near, sizes = unpacked(asking.column("near"), np.int64)
                ends, wanted = np.cumsum(sizes), matrix(asking.column("vector"))
                places = np.searchsorted(index[0], near)
                for query, a, b, vector in zip(asking.column("query").to_pylist(), ends - sizes, ends, wanted, strict=True):
                    found.append((query, near[a:b], index[1][places[a:b]] @ vector))
            if found:
                heads = np.cumsum([0, *(len(ids) for _, ids, _ in found[:-1])])
                yield pa.RecordBatch.from_arrays([
                    pa.array([query for query, _, _ in found], pa.int64()), packed(np.concatenate([ids for _, ids, _ in found]), heads),
                    packed(np.concatenate([scores for *_, scores in found]), heads)], ["query", "near", "score"])

    schema = "part long, query long, near binary, vector binary"
    rows = nodes.select("node", "vector").mapInArrow(place, schema).union(asked.select("query", "near", "wanted").mapInArrow(spread, schema))
    return rows.repartition("part").sortWithinPartitions("part", F.asc_nulls_first("query")).mapInArrow(
        score, "query long, near binary, score binary")


def walk(graph: DataFrame, nodes: DataFrame, total: int, queries: DataFrame, width: int, opened: int, settled: float) -> DataFrame:
    """Greedy search: lists of the ``width`` best nodes found for each query, as ``node``.

    Starts from the query's own place in the graph. In every round the ``opened`` best nodes
    that have not been asked yet show their neighbours, until at most the share ``settled`` of
    all nodes found is left.
    """
    parts = max(nodes.sparkSession.sparkContext.defaultParallelism, -(-total // PART_ROWS))
    wanted = queries.join(nodes, "node").select(F.col("node").alias("query"), F.col("vector").alias("wanted"))
    beam = stage(graph.join(queries, "node").select("node", "near", "score", same_for_all("near", True).alias("fresh")), "beam")

    def best_fresh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, sizes = unpacked(batch.column("near"), np.int64)
            chosen = np.flatnonzero(to_open(unpacked(batch.column("fresh"), bool)[0], sizes))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), sizes)[chosen]), pa.array(near[chosen])],
                                             ["query", "node"])

    def to_open(fresh: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        before = np.cumsum(fresh) - fresh
        return fresh & (before - np.repeat(before[np.minimum(np.cumsum(sizes) - sizes, max(fresh.size - 1, 0))], sizes) < opened)

    def mark_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fresh, sizes = unpacked(batch.column("fresh"), bool)
            left = packed(fresh & ~to_open(fresh, sizes), np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "near", "score")), left], ["node", "near", "score", "fresh"])

    def unknown(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Nodes shown to a query that it does not know yet."""
        near, sizes = unpacked(batch.column("near"), np.int64)
        query, known = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), sizes) for c in ("query", "known"))
        order = np.lexsort((~known, near, query))
        new = np.append(True, (query[order][1:] != query[order][:-1]) | (near[order][1:] != near[order][:-1]))[:order.size]
        kept = order[new & ~known[order] & (near[order] != query[order])]
        heads = first_of_each(query[kept])
        yield pa.RecordBatch.from_arrays([pa.array(query[kept][heads]), packed(near[kept], heads)], ["query", "near"])

    while True:
        found, left = count_fresh(beam)
        if left <= settled * found:
            return beam
        shown = beam.mapInArrow(best_fresh, "query long, node long").join(graph.select("node", "near"), "node").select(
            "query", "near", F.lit(False).alias("known"))
        new = by_key(shown.union(beam.select("node", "near", F.lit(True))), "query", unknown, "query long, near binary")
        scored = score_in_parts(new.join(wanted, "query"), nodes, parts)
        beam = stage(best_edges(beam.mapInArrow(mark_asked, LISTS).union(
            scored.select("query", "near", "score", same_for_all("near", True))), width), "beam")


def neighbours_of_one_length(vectors: DataFrame, is_query: Column, count: int, degree: int, trees: int, leaf_size: int,
                             settled: float, width: int, opened: int, sample_rows: int, seed: int) -> DataFrame:
    first = vectors.groupBy("vector").agg(F.min("vec_id").alias("node"))
    placed = stage(vectors.join(first, "vector").select("vec_id", "node", "vector"), "placed_vectors")
    nodes = stage(pack_vectors(placed.where("vec_id = node")), "packed_vectors")
    total = nodes.count()
    graph = stage(best_edges(first_edges(nodes, total, degree, trees, leaf_size, sample_rows, seed), degree), "neighbour_graph")
    while True:
        edges, fresh = count_fresh(graph)
        if fresh <= settled * edges:
            break
        graph = stage(descend(graph, nodes, degree, degree // 2), "neighbour_graph")

    queries = placed.where(is_query)
    asked = queries.select("node").distinct()

    def close_to_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores so far are in single precision: all that may be among the best in double precision go on."""
        for batch in batches:
            near, sizes = unpacked(batch.column("near"), np.int64)
            score, ends = unpacked(batch.column("score"), np.float32)[0], np.cumsum(sizes)
            if near.size:
                last = score[np.minimum(ends - sizes + count, ends) - 1]
                largest = np.maximum.reduceat(np.abs(score), ends - sizes)
                chosen = score >= np.repeat(last - ROUNDING * largest, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), sizes)[chosen]), pa.array(near[chosen])],
                                                 ["query", "node"])

    found = walk(graph, nodes, total, asked, width, opened, settled / 10).mapInArrow(close_to_best, "query long, node long").union(
        asked.select(F.col("node").alias("query"), "node"))
    copy = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = placed.withColumn("copy", copy).where(F.col("copy") <= count + 1).select("node", "vec_id", "vector")
    asking = queries.select(F.col("node").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"))
    pairs = found.join(members, "node").join(asking, "query").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.select("query_id", "vec_id", inner_product(F.col("wanted"), F.col("vector")).alias("score")).select(
        "query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_neighbours(table: DataFrame, is_query: Column, count: int = 20, degree: int = 48, trees: int = 8,
                       leaf_size: int = 2048, settled: float = 0.01, width: int = 512, opened: int = 128,
                       sample_rows: int = 20_000, seed: int = 3) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest other vectors found.

    Nearness is the inner product in double precision, ties go to the smaller vec_id. Equal
    vectors share one node of the graph, however many there are; each still counts as a
    neighbour of its own. The graph is done when a step renews at most the share ``settled``
    of its edges. Vectors are only compared with others of their length, each length in a graph
    of its own. See :func:`usable_vectors` for rows that take no part.
    """
    vectors = usable_vectors(table)
    lengths = sorted(row[0] for row in vectors.select(F.size("vector")).distinct().collect()) or [0]
    return reduce(DataFrame.union, [neighbours_of_one_length(
        vectors.where(F.size("vector") == length), is_query, count, degree, trees, leaf_size, settled, width, opened, sample_rows, seed)
        for length in lengths])


def nearest_neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
