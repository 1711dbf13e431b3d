"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt into shards of a fixed size. Within a shard every node links to
near nodes that came before it; a few nodes also live on higher levels, whose long
links lead a search to the right region. Levels are stored as flat arrays of
neighbours. Every query searches all shards, and the shards' results are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycolens.session import materialize

SHARD_ROWS = 16384
BUILD_BLOCK = 256
LINKS = 24
SEARCH_WIDTH = 64


def spread(near: np.ndarray, others: np.ndarray, units: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pick up to ``most`` of each row's candidates (nearest first, padded with -1), each
    nearer to the row's node than to those picked before; the nearest others fill what is left."""
    among = units[others] @ units[others].transpose(0, 2, 1)
    covered = np.full(near.shape, -np.inf, dtype=np.float32)
    picked = np.zeros(near.shape, dtype=bool)
    for i in range(near.shape[1]):
        picked[:, i] = (covered[:, i] < near[:, i]) & (picked.sum(1) < most)
        covered = np.where(picked[:, i, None], np.maximum(covered, among[:, i]), covered)
    order = np.argsort(~picked, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1), np.take_along_axis(others, order, 1)


def build_level(units: np.ndarray, nodes: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of ``nodes``, one row per node of the shard, padded with -1.

    Every node links to near nodes before it, and they link back; of a node's links
    in both directions, the best ``2 * links`` stay."""
    found = []
    for at in range(0, len(nodes), BUILD_BLOCK):
        block = nodes[at:at + BUILD_BLOCK]
        values = units[block] @ units[nodes[:at + len(block)]].T
        values[np.arange(values.shape[1]) >= at + np.arange(len(block))[:, None]] = -np.inf
        best = np.argpartition(-values, min(2 * links, values.shape[1]) - 1, axis=1)[:, :2 * links]
        near = np.take_along_axis(values, best, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        near, best = np.take_along_axis(near, order, 1), np.take_along_axis(best, order, 1)
        near, others = spread(near, np.where(np.isfinite(near), nodes[best], -1), units, links)
        rows = np.repeat(block, others.shape[1]).reshape(others.shape)
        found.append((rows[others >= 0], others[others >= 0], near[others >= 0]))
    source, target, near = (np.concatenate(part) for part in zip(*found))
    source, target, near = np.concatenate([source, target]), np.concatenate([target, source]), np.tile(near, 2)
    order = np.lexsort((-near, source))
    source, target, near = source[order], target[order], near[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    kept = rank < 4 * links
    others = np.full((len(units), 4 * links), -1, dtype=np.int32)
    values = np.full(others.shape, -np.inf, dtype=np.float32)
    others[source[kept], rank[kept]], values[source[kept], rank[kept]] = target[kept], near[kept]
    return np.concatenate([spread(values[at:at + BUILD_BLOCK], others[at:at + BUILD_BLOCK], units, 2 * links)[1]
                           for at in range(0, len(units), BUILD_BLOCK)])


class Graph:
    """A shard: distinct vectors, the ids that share each, and the levels' neighbours."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels
        self.units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS) -> Graph:
        graph = cls(vectors, [])
        step, nodes = 1, np.arange(len(vectors))
        while len(nodes) > 1 or not graph.levels:
            graph.levels.append(build_level(graph.units, nodes, links))
            step *= links
            nodes = np.arange(0, len(vectors), step)
        return graph

    def search(self, query: np.ndarray, width: int) -> list[int]:
        """About the ``width`` nearest nodes."""
        at, near = 0, float(self.units[0] @ query)
        for level in self.levels[:0:-1]:
            while True:
                others = level[at][level[at] >= 0]
                values = self.units[others] @ query
                if not len(values) or values.max() <= near:
                    break
                at, near = int(others[values.argmax()]), float(values.max())
        seen = np.zeros(len(self.units), dtype=bool)
        seen[at] = True
        found, open_ = [(near, at)], [(-near, at)]
        while open_:
            near, at = heapq.heappop(open_)
            if len(found) == width and -near < found[0][0]:
                break
            others = self.levels[0][at]
            others = others[others >= 0]
            others = others[~seen[others]]
            seen[others] = True
            for value, other in zip((self.units[others] @ query).tolist(), others.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (value, other))
                elif value > found[0][0]:
                    heapq.heapreplace(found, (value, other))
                else:
                    continue
                heapq.heappush(open_, (-value, other))
        return [node for _, node in found]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors without null, zero or non-finite ones."""
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).where(~wrong)
            .where(F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector")))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """One row per shard: its distinct vectors, their ids and the flat neighbour arrays.

    Vectors of different length go to different shards. Every usable row is in the
    index; rows with equal vectors share a node.
    """
    rows = _usable(vectors, id_col, vector_col)
    shards = max(1, -(-rows.count() // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        size = table.column("size")[0].as_py()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        order = np.argsort(ids, kind="stable")
        distinct, node = np.unique(values[order], axis=0, return_inverse=True)
        shuffle = np.random.default_rng(0).permutation(len(distinct))  # np.unique sorts
        place = np.argsort(shuffle)[node.ravel()]
        by_node = np.argsort(place, kind="stable")
        graph = Graph.build(distinct[shuffle])
        return pa.table({
            "shard": table.column("shard")[:1], "size": table.column("size")[:1],
            "vectors": [graph.vectors.astype("<f8").tobytes()],
            "ids": [ids[order][by_node].astype("<i8").tobytes()],
            "starts": [np.searchsorted(place[by_node], np.arange(len(distinct) + 1)).astype("<i8").tobytes()],
            "levels": [[level.astype("<i4").tobytes() for level in graph.levels]]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return dealt.repartition(shards, "size", "shard").groupBy("size", "shard").applyInArrow(
        build, "shard int, size int, vectors binary, ids binary, starts binary, levels array<binary>")


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, width: int = SEARCH_WIDTH,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every query, itself excluded.

    Every query goes to every shard. A shard's task reads its graph once and then answers
    the queries one after the other, so neither side is held as a whole, in a task or in
    the driver. The score is the cosine of the original vectors in double precision; ties
    go to the smaller id.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asked = (_usable(queries, id_col, vector_col)
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    # Without an id, a graph sorts before its queries. A fixed number of partitions, so
    # that few bytes still spread over many tasks.
    parts = (index.unionByName(asked, allowMissingColumns=True).repartition(shards, "size", "shard")
             .sortWithinPartitions("size", "shard", "vec_id"))

    def search(batches):
        place = graph = None
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                here, query = (get("size"), get("shard")), get("vec_id")
                if query is None:
                    place, vectors = here, np.frombuffer(get("vectors"), "<f8").reshape(-1, get("size"))
                    ids, starts = (np.frombuffer(get(n), "<i8") for n in ("ids", "starts"))
                    graph = Graph(vectors, [np.frombuffer(level, "<i4").reshape(len(vectors), -1)
                                            for level in get("levels")])
                    lengths = np.linalg.norm(vectors, axis=1)
                elif here == place:
                    vector = np.array(get("vector"))
                    norm = np.linalg.norm(vector)
                    nodes = np.array(graph.search((vector / norm).astype(np.float32), width))
                    scores = vectors[nodes] @ vector / (lengths[nodes] * norm)
                    best = [(-score, int(i)) for node, score in zip(nodes.tolist(), scores.tolist())
                            for i in ids[starts[node]:min(starts[node + 1], starts[node] + k + 1)]
                            if i != query]
                    out += [(query, i, -score) for score, i in heapq.nsmallest(k, best)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)],
                                                 ["query_id", "vec_id", "score"])

    found = parts.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Index all rows, then search it for the rows where ``is_query`` holds.

    Rows whose id or vector is null, or whose vector is zero, empty or holds null or
    non-finite components, take no part. Ids are integers; a repeated row counts once.
    Returns ``query_id, rank, vec_id, score``.
    """
    index = materialize(build_index(vectors, id_col=id_col, vector_col=vector_col), "neighbour-index")
    return search_index(index, vectors.where(is_query), k, id_col=id_col, vector_col=vector_col)


def nearest_neighbours_job(spark: SparkSession, base: str) -> DataFrame:
    """Five nearest rows of the ``embeddings`` table for every fiftieth id."""
    return nearest_neighbours(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
