"""Approximate nearest neighbours by cosine, with a pruned directed graph in each shard.

Vectors are divided into shards of bounded size.  In a shard, points enter the graph in growing
batches.  A greedy search from a fixed start proposes neighbours for each new point; going
outwards from the nearest, an edge is kept unless a kept neighbour is nearer to its end by the
factor ``ALPHA``.  That leaves few edges in varied directions.  A query walks every shard's
graph, keeping the ``beam`` best points found, and the best of all shards are ranked
by their exact cosine.  Equal vectors are one point of the graph, so copies do not crowd it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import stored

DEGREE, BEAM, ALPHA = 24, 48, 1.2
#: Points expanded at once in a search, and points searched for at once.
WIDTH, TOGETHER = 4, 512


class Graph:
    """Unit vectors (the last row stands for "none") and the edges of each."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.none = len(points)
        self.points = np.vstack([points, np.zeros((1, points.shape[1]))]).astype(np.float32)
        self.edges = np.full((self.none + 1, DEGREE), self.none, np.int32) if edges is None else edges
        if edges is None:
            self.build()

    def build(self):
        done = 1
        while done < self.none:
            batch = np.arange(done, min(done + min(max(done, 32), TOGETHER), self.none))
            near, far = self.search(self.points[batch])
            self.edges[batch] = self.pruned(near, far)
            source, slot = np.nonzero(self.edges[batch] != self.none)
            targets = self.edges[batch][source, slot]
            self.add(targets, batch[source])
            done = batch[-1] + 1

    def add(self, at: np.ndarray, new: np.ndarray):
        """Edges back from ``at`` to ``new``; the edges of a point are pruned anew."""
        changed = np.unique(at)
        start, slot = np.nonzero(self.edges[changed] != self.none)
        a = np.concatenate([at, changed[start]])
        b = np.concatenate([new, self.edges[changed][start, slot]])
        far = 1 - np.einsum("ij,ij->i", self.points[a], self.points[b])
        order = np.lexsort((b, far, a))
        a, b, far = a[order], b[order], far[order]
        first = np.searchsorted(a, changed)
        rank = np.arange(len(a)) - first[np.searchsorted(changed, a)]
        width = max(int(rank.max()) + 1, DEGREE)
        for part in np.array_split(np.arange(len(changed)), len(changed) * width * width // (1 << 24) + 1):
            inside = (a >= changed[part[0]]) & (a <= changed[part[-1]])
            row = np.searchsorted(changed[part], a[inside])
            near = np.full((len(part), width), self.none, np.int32)
            gaps = np.full((len(part), width), np.inf, np.float32)
            near[row, rank[inside]], gaps[row, rank[inside]] = b[inside], far[inside]
            self.edges[changed[part]] = self.pruned(near, gaps)

    def pruned(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` diverse points of each row; rows are sorted by distance."""
        ends = self.points[near]
        between = 1 - ends @ ends.transpose(0, 2, 1)
        alive = near != self.none
        kept = np.full((len(near), DEGREE), self.none, np.int32)
        rows = np.arange(len(near))
        for i in range(DEGREE):
            best = alive.argmax(axis=1)
            some = alive[rows, best]
            if not some.any():
                break
            kept[some, i] = near[rows, best][some]
            alive &= ALPHA * between[rows, best] > far
            alive[rows, best] = False
        return kept

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The best points found for each query with their distances, nearest first."""
        m, rows = len(queries), np.arange(len(queries))[:, None]
        near = np.full((m, beam), self.none, np.int32)
        far = np.full((m, beam), np.inf, np.float32)
        near[:, 0], far[:, 0] = 0, 1 - queries @ self.points[0]
        seen = np.zeros((m, self.none + 1), bool)
        seen[:, [0, self.none]] = True
        fresh = near != self.none
        while fresh.any():
            pick = np.argsort(~fresh, axis=1, kind="stable")[:, :WIDTH]
            chosen = np.where(fresh[rows, pick], near[rows, pick], self.none)
            fresh[rows, pick] = False
            ends = np.sort(self.edges[chosen].reshape(m, -1), axis=1)
            new = ~seen[rows, ends]
            new[:, 1:] &= ends[:, 1:] != ends[:, :-1]
            seen[rows, ends] = True
            at, slot = np.nonzero(new)
            gaps = np.full(ends.shape, np.inf, np.float32)
            gaps[at, slot] = 1 - np.einsum("ij,ij->i", self.points[ends[at, slot]], queries[at])
            near, far = np.hstack([near, np.where(new, ends, self.none)]), np.hstack([far, gaps])
            fresh = np.hstack([fresh, new])
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            near, far, fresh = near[rows, order], far[rows, order], fresh[rows, order]
        return near, far


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(-1, size)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_index(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """One row per shard: ``size`` (of its vectors), ``shard``, ``ids``, ``vectors``, ``point`` and ``edges`` as bytes."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        values = matrix(table.column("vector").combine_chunks(), size)
        ids = np.asarray(table.column("vec_id"), np.int64)
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        distinct, point = np.unique(values, axis=0, return_inverse=True)
        mixed = np.random.default_rng(5).permutation(len(distinct))
        place = np.argsort(mixed)
        graph = Graph(unit(distinct[mixed]))
        parts = (ids, distinct[mixed], place[point.ravel()].astype(np.int32), graph.edges)
        return pa.table({"size": pa.array([size], pa.int32()), "shard": [table.column("shard")[0].as_py()]}
                        | {n: pa.array([p.tobytes()], pa.binary()) for n, p in zip(("ids", "vectors", "point", "edges"), parts)})

    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)))
    return placed.groupBy("size", "shard").applyInArrow(
        build, "size int, shard long, ids binary, vectors binary, point binary, edges binary")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and ``size`` of the distinct rows that have a direction."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0))
            .distinct().withColumn("size", F.size("vector")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = 64, block_rows: int = 2_000,
            shard_rows: int = 4_000) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``.  A query's own id is no candidate.  Ties go to the
    smaller id.  Vectors that are null, zero, or hold a null or non-finite component take
    no part, and only vectors of equal length are compared.  Repeated rows count once.
    """
    index = stored(build_index(usable(vectors), shard_rows), "neighbours")
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // block_rows))
    asked = (asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked")))
    pairs = index.join(asked.join(index.select("size", "shard"), "size"), ["size", "shard"])

    def search(batches):
        for row in (row for batch in batches for row in (batch.slice(i, 1) for i in range(len(batch)))):
            size = row.column("size")[0].as_py()
            ids, values, point, edges = (np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in (
                ("ids", np.int64), ("vectors", np.float64), ("point", np.int32), ("edges", np.int32)))
            values = unit(values.reshape(-1, size))
            graph = Graph(values, edges.reshape(-1, DEGREE))
            order = np.argsort(point, kind="stable")
            first = np.searchsorted(point[order], np.arange(len(values) + 1))
            wanted = row.column("asked").flatten()
            names, vectors = np.asarray(wanted.field("vec_id")), unit(matrix(wanted.field("vector"), size))
            found = []
            for at in range(0, len(names), TOGETHER):
                part = vectors[at:at + TOGETHER]
                near, _ = graph.search(part.astype(np.float32), max(beam, k + 1))
                for name, vector, points in zip(names[at:at + TOGETHER], part, near):
                    points = points[points != graph.none]
                    scores = np.einsum("ij,j->i", values[points], vector)
                    # The smallest k + 1 ids of equal vectors are enough, as one may be the query.
                    members = [order[first[p]:min(first[p + 1], first[p] + k + 1)] for p in points]
                    score = np.repeat(scores, [len(x) for x in members])
                    others = ids[np.concatenate(members)]
                    keep = others != name
                    best = np.lexsort((others[keep], -score[keep]))[:k]
                    found.append((np.full(len(best), name), others[keep][best], score[keep][best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = pairs.select("size", "ids", "vectors", "point", "edges", "asked").mapInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
