"""Approximate nearest neighbours by a neighbour graph and greedy search on it.

NN-descent builds the graph: neighbours of a vector are likely neighbours of each
other, so every round compares the vectors around each vector and keeps what is
nearer than before.  The first graph comes from comparing vectors within small
leaves of random projection trees.  A search starts from a few vectors and keeps moving
to the neighbours of the nearest ones found, until none of them is new.

Vectors are dealt into blocks of nearby ones, several times over and each time along
other borders, so that neighbours parted by one border meet elsewhere.  NN-descent runs
within each block, and the graph joins what all blocks found.  A vector is thus sent
a fixed number of times, however many there are.  Equal vectors are one node of the
graph, so a frequent vector costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.storage import read_table, saved

NEIGHBOURS = 40  # kept for each vector
BLOCK_ROWS = 10_000  # vectors in a block, about, at most
DEALS = 8  # times that all vectors are dealt into blocks
LINKS = 20  # neighbours that each deal finds for a vector
SAMPLED = 32  # vectors a block, on average, that fix the borders
LEAF_ROWS = 500  # vectors compared with each other at first, at most
TREES = 2
ROUNDS = 8
SETTLED = 0.05  # a block's graph is done when a round changes a smaller share of it
BEAM = 256  # nearest vectors that a search keeps
STEP = 32  # of these, how many it follows at once
ENTRIES = 256  # vectors, fixed for all searches, of which the nearest start one
RESULTS = 10

EDGES = T.StructType(
    [
        T.StructField("node", T.LongType()),
        T.StructField("other", T.LongType()),
        T.StructField("distance", T.FloatType()),
    ]
)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0), np.float32)


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of each matrix in ``x``."""
    norms = np.einsum("...ij,...ij->...i", x, x)
    return np.maximum(norms[..., :, None] + norms[..., None, :] - 2 * x @ np.swapaxes(x, -1, -2), 0)


def _nearest(ids: np.ndarray, distances: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest distinct ids of each row, ascending; free places have an infinite distance."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, distances = np.take_along_axis(ids, order, 1), np.take_along_axis(distances, order, 1)
    distances[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(distances, order, 1)


def _leaves(x: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Split rows at medians of random projections until the parts are small."""
    todo = [np.arange(len(x))]
    while todo:
        part = todo.pop()
        if len(part) <= LEAF_ROWS:
            yield part
            continue
        order = np.argsort(x[part] @ rng.normal(size=x.shape[1]), kind="stable")
        todo += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]


def _first_neighbours(x: np.ndarray, links: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest neighbours of a block's vectors within the leaves of a few trees; free places are infinitely far."""
    ids = np.repeat(np.arange(len(x))[:, None], links, axis=1)
    near = np.full(ids.shape, np.inf, np.float32)
    for tree in range(TREES):
        for leaf in _leaves(x, np.random.default_rng([seed, tree])):
            d = _squares(x[leaf])
            np.fill_diagonal(d, np.inf)
            best = np.argpartition(d, min(links, len(leaf) - 1), axis=1)[:, :links]
            both = np.hstack([ids[leaf], leaf[best]]), np.hstack([near[leaf], np.take_along_axis(d, best, 1)])
            # Free places repeat the vector's own id and stay infinite.
            ids[leaf], near[leaf] = _nearest(np.where(np.isinf(both[1]), leaf[:, None], both[0]), both[1], links)
    return ids, near


def _closer(x: np.ndarray, ids: np.ndarray, near: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, int]:
    """One round: compare the vectors around each vector; also returns how many neighbours are new."""
    n, links = ids.shape
    # A vector's surroundings: itself, its neighbours and some of those that it is a neighbour of.
    edges = rng.permutation(np.flatnonzero(np.isfinite(near)))
    edges = edges[np.argsort(ids.ravel()[edges], kind="stable")]
    other = ids.ravel()[edges]
    place = np.arange(len(other)) - np.searchsorted(other, other)
    back = np.repeat(np.arange(n)[:, None], links, axis=1)
    back[other[place < links], place[place < links]] = edges[place < links] // links
    around = np.hstack([np.arange(n)[:, None], ids, back])

    pairs, distances = [edges // links * n + other], [near.ravel()[edges]]
    for at in range(0, n, 256):
        pick = around[at : at + 256]
        d = _squares(x[pick])
        a, b = np.broadcast_to(pick[:, :, None], d.shape), np.broadcast_to(pick[:, None, :], d.shape)
        better = (d < near[:, -1][a]) & (a != b)
        found, first = np.unique(a[better] * n + b[better], return_index=True)
        pairs.append(found)
        distances.append(d[better][first])
    # A pair found again keeps its first distance, so rounding makes none look new.
    pairs, first = np.unique(np.concatenate(pairs), return_index=True)
    distance, new = np.concatenate(distances)[first], first >= len(edges)
    order = np.lexsort((distance, pairs // n))
    row = pairs[order] // n
    place = np.arange(len(row)) - np.searchsorted(row, row)
    order, row, place = order[place < links], row[place < links], place[place < links]
    ids, near = np.repeat(np.arange(n)[:, None], links, axis=1), np.full(ids.shape, np.inf, np.float32)
    ids[row, place], near[row, place] = pairs[order] % n, distance[order]
    return ids, near, int(new[order].sum())


def _descend(x: np.ndarray, links: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """NN-descent: places and squared distances of the neighbours found for each row of ``x``."""
    ids, near = _first_neighbours(x, links, seed)
    for turn in range(ROUNDS if len(x) > LEAF_ROWS else 0):  # one leaf has compared all
        ids, near, new = _closer(x, ids, near, np.random.default_rng([seed, turn]))
        if new < SETTLED * ids.size:
            break
    return ids, near


def _keep_nearest(edges: DataFrame) -> DataFrame:
    """The nearest neighbours of each node, once each."""
    once = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("node").orderBy("distance", "other")
    return once.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS)


def _borders(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Halve a sample ``depth`` times, each part between two centres of its own.

    Returns a direction and the median along it for each part; part i has the halves 2i and 2i + 1.
    """
    directions, medians = np.zeros((2**depth, sample.shape[1]), np.float32), np.zeros(2**depth, np.float32)
    parts = {1: sample}
    for i in range(1, 2**depth):
        part = parts.pop(i)
        a, b = part[rng.integers(len(part), size=2)] if len(part) else np.zeros((2, sample.shape[1]))
        for _ in range(5):
            side = part @ (a - b) > (a @ a - b @ b) / 2
            if side.all() or not side.any():
                break
            a, b = part[side].mean(axis=0), part[~side].mean(axis=0)
        # A little chance in the direction keeps different vectors from falling on one point.
        along = (a - b) / (np.linalg.norm(a - b) or 1) + rng.normal(size=len(a)) * 0.1 / len(a) ** 0.5
        directions[i] = along
        places = part @ directions[i]
        medians[i] = np.median(places) if len(part) else 0
        parts[2 * i], parts[2 * i + 1] = part[places <= medians[i]], part[places > medians[i]]
    return directions, medians


def _blocks(nodes: DataFrame, rows: int):
    """A column function: the block of a vector in each deal.  Blocks are of about one size."""
    depth = int(np.ceil(np.log2(max(1, rows / BLOCK_ROWS))))
    if not depth:
        return lambda vector: F.array(F.lit(0))
    every = max(1, rows // max(4096, SAMPLED * 2**depth))
    sample = _matrix(nodes.filter(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select("vector").toArrow().column(0))
    borders = [_borders(sample, depth, np.random.default_rng(deal)) for deal in range(DEALS)]

    def deal(vectors: pa.Array) -> pa.Array:
        v = _matrix(vectors)
        blocks = np.ones((len(v), DEALS), np.int32)
        for k, (directions, medians) in enumerate(borders if len(v) else []):
            for _ in range(depth):
                at = blocks[:, k]
                blocks[:, k] = 2 * at + (np.einsum("ij,ij->i", v, directions[at]) > medians[at])
        return pa.array(list(blocks), pa.list_(pa.int32()))

    return F.arrow_udf(deal, T.ArrayType(T.IntegerType()))


def dealt_vectors(nodes: DataFrame, rows: int) -> DataFrame:
    """(node, vector, deal, block): each of the ``rows`` vectors once in every deal, or just once if one block holds all."""
    dealt = nodes.select("node", "vector", F.posexplode(_blocks(nodes, rows)("vector")).alias("deal", "block"))
    return dealt.repartition(DEALS * (rows // BLOCK_ROWS + 1), "deal", "block")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(node, other, distance, place): the nearest neighbours found for each vector.

    ``nodes`` has distinct, finite vectors of one length: node long, vector array<float>.
    The distance is squared.
    """
    rows = nodes.count()
    links = LINKS if rows > BLOCK_ROWS else NEIGHBOURS

    def edges(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        names = block.column("node").to_numpy()
        ids, near = _descend(_matrix(block.column("vector")), links, key[0].as_py())
        row, place = np.nonzero(np.isfinite(near))
        return pa.table([names[row], names[ids[row, place]], near[row, place]], EDGES.names)

    found = dealt_vectors(nodes, rows).groupBy("deal", "block").applyInArrow(edges, EDGES)
    return saved(_keep_nearest(found), "neighbour-graph")


@F.arrow_udf(T.DoubleType())
def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Euclidean distance in double precision."""
    return pa.array(np.sqrt(((_matrix(a).astype(np.float64) - _matrix(b)) ** 2).sum(axis=1)) if len(a) else np.empty(0))


def _entries(nodes: DataFrame):
    """A column function: the nearest few of a fixed set of vectors, as an array of nodes."""
    table = nodes.orderBy(F.xxhash64("node")).limit(ENTRIES).toArrow()
    ids, x = table.column("node").to_numpy(), _matrix(table.column("vector")).astype(np.float64)

    def pick(vectors: pa.Array) -> pa.Array:
        v = _matrix(vectors)
        d = (x**2).sum(1) - 2 * v @ x.T if len(v) else np.empty((0, len(ids)))
        return pa.array(list(ids[np.argsort(d, axis=1, kind="stable")[:, :4]]), pa.list_(pa.int64()))

    return F.arrow_udf(pick, T.ArrayType(T.LongType()))


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, node, distance): the nearest ``BEAM`` nodes found for each query.

    ``queries`` has query_id, vector and start: a node to begin with, such as the
    query's own place in the graph, or null.
    """
    queries = saved(queries, "queries")
    starts = F.array_compact(F.array_append(_entries(nodes)("vector"), F.col("start")))
    fresh = queries.select("query_id", F.explode(starts).alias("node")).distinct()
    beam = None
    while True:
        vectors = nodes.select("node", F.col("vector").alias("_other"))
        reached = fresh.join(vectors, "node").join(queries.select("query_id", "vector"), "query_id")
        reached = reached.select("query_id", "node", _distance("vector", "_other").alias("distance"), F.lit(False).alias("followed"))
        order = Window.partitionBy("query_id").orderBy("distance", "node")
        seen = reached if beam is None else beam.union(reached)
        kept = seen.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= BEAM).drop("_place")
        turn = F.row_number().over(Window.partitionBy("query_id", "followed").orderBy("distance", "node"))
        kept = saved(kept.withColumn("now", ~F.col("followed") & (turn <= STEP)), "search-beam")
        following = kept.filter("now")
        if following.isEmpty():
            return kept.select("query_id", "node", "distance")
        beam = kept.select("query_id", "node", "distance", (F.col("followed") | F.col("now")).alias("followed"))
        around = following.select("query_id", "node").join(graph.select("node", "other"), "node")
        fresh = around.select("query_id", F.col("other").alias("node")).distinct().join(beam, ["query_id", "node"], "left_anti")


def nearest_vectors(embeddings: DataFrame, is_query: F.Column, results: int = RESULTS) -> DataFrame:
    """For each row of ``embeddings`` chosen by ``is_query``, its nearest other rows.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; equal distances rank by vec_id.  Vectors that are null, zero, empty or hold null or
    non-finite components take no part, nor do rows with a null vec_id or, where lengths
    differ, those not of the most frequent length.  Repeated rows count once.  Fewer
    than ``results`` candidates give fewer rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # Adding 0 turns -0 into 0, so that equal vectors are equal throughout.
    vector = F.transform("embedding", lambda x: (x + F.lit(0.0).cast("float")).cast("float"))
    rows = embeddings.filter("vec_id is not null").filter(sound).select("vec_id", vector.alias("vector"), is_query.alias("is_query"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("vector") == (lengths["length"] if lengths else 0))
    rows = saved(rows.withColumn("key", F.sha2(F.to_binary(F.array_join(F.transform("vector", lambda x: x.cast("string")), ","), F.lit("utf-8")), 256)), "vectors")

    nodes = rows.groupBy("key").agg(F.min("vec_id").alias("node"))
    members = saved(rows.select("vec_id", "key", "is_query").join(nodes, "key").select("vec_id", "node", "is_query").distinct(), "vector-nodes")
    nodes = saved(rows.join(nodes, (rows["key"] == nodes["key"]) & (F.col("vec_id") == F.col("node"))).select("node", "vector").dropDuplicates(["node"]), "distinct-vectors")
    graph = neighbour_graph(nodes)

    # Equal queries share one search.
    asked = members.filter("is_query")
    places = asked.select("node").distinct().join(nodes, "node")
    found = search(graph, nodes, places.select(F.col("node").alias("query_id"), "vector", F.col("node").alias("start")))

    # Of equal vectors, only so many of the smallest vec_id can be among the results.
    order = Window.partitionBy("node").orderBy("vec_id")
    first = members.select("vec_id", "node").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= results + 1).drop("_n")
    close = found.join(first, "node").select(F.col("query_id").alias("node"), "vec_id", F.col("distance").alias("score"))
    order = Window.partitionBy("node").orderBy("score", "vec_id")
    close = close.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= results + 1)
    pairs = asked.select(F.col("vec_id").alias("query_id"), "node").join(close, "node").filter("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
