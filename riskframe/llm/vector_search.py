"""Nearest neighbours by inner product, over robust-pruned proximity graphs.

Vectors are dealt to shards of bounded size by a hash. In each shard, every vector gets up to
`DEGREE` directed edges: a greedy search from fixed entries proposes neighbours, and pruning
keeps a proposal only if no nearer neighbour already lies clearly closer to it, so edges lead
in different directions. A query then walks the graph of every shard with a beam of the best
vectors found so far, and the best of all shards are its answer.

Equal vectors are one vertex, which lists only the ids that can appear in an answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.rows import stored
from riskframe.session import ship_package

NEIGHBOURS = 20
DEGREE = 32
#: Vectors a search keeps in view; wider is slower and finds more.
BEAM = 96
#: How much closer to a kept neighbour than to the vertex a vector must be to lose its edge.
SLACK = 1.2
#: Distinct vectors in a shard, on average.
SHARD_VECTORS = 8192
#: Vertices expanded at a time in each search, and searches run side by side.
EXPAND, SIDE_BY_SIDE = 4, 512


class ProximityGraph:
    """A directed graph over the rows of a matrix, searched by inner product.

    One more coordinate gives all vectors equal length. A query has zero there, so its
    inner products stay as they are and follow the order of Euclidean distance."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK):
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.top = float(squares.max())
        extra = np.sqrt(np.maximum(self.top - squares, 0))
        self.points = np.hstack([vectors, extra[:, None]]).astype(np.float32)
        self.degree, self.beam, self.slack = degree, beam, slack
        n = len(vectors)
        draw = np.random.default_rng(n)
        centre = int(np.argmax(self.points @ self.points.mean(axis=0)))
        # Shards no larger than the beam have every vector as an entry: searches are then exact.
        self.entries = np.unique(np.append(draw.permutation(n)[: beam - 1] if n > beam else np.arange(n), centre))
        self.edges = np.full((n, degree), -1, np.int32)
        if n > beam:
            self.edges[:, : degree // 2] = draw.integers(0, n, (n, degree // 2))
            order = draw.permutation(n)
            for start in range(0, n, SIDE_BY_SIDE):
                self._insert(order[start : start + SIDE_BY_SIDE])

    def search(self, queries: np.ndarray) -> np.ndarray:
        """The beam of each query (rows of `points` width), best first; -1 fills up."""
        count, n, beam = len(queries), len(self.points), self.beam
        line = np.arange(count)[:, None]
        seen = np.full((count, n), -1, np.int32)
        seen[:, self.entries] = 0
        ids = np.full((count, beam), -1, np.int32)
        scores = np.full((count, beam), -np.inf, np.float32)
        first = queries @ self.points[self.entries].T
        order = np.argsort(-first, axis=1)[:, :beam]
        ids[:, : order.shape[1]] = self.entries[order]
        scores[:, : order.shape[1]] = np.take_along_axis(first, order, axis=1)
        done = ids < 0
        stamp = 0
        live = np.arange(count)
        while len(live):
            rows = line[: len(live)]
            pick = np.argsort(done[live], axis=1, kind="stable")[:, :EXPAND]
            fresh = ~done[live[:, None], pick]
            done[live[:, None], pick] = True
            around = self.edges[np.where(fresh, ids[live[:, None], pick], 0)]
            around = np.where(fresh[:, :, None], around, -1).reshape(len(live), -1)
            places = np.maximum(around, 0)
            new = (around >= 0) & (seen[live[:, None], places] < 0)
            marks = np.broadcast_to(stamp + 1 + np.arange(around.shape[1], dtype=np.int32), around.shape)
            seen[np.broadcast_to(live[:, None], around.shape)[new], places[new]] = marks[new]
            new &= seen[live[:, None], places] == marks  # a vertex met twice in one step counts once
            stamp += around.shape[1]
            found = np.full(around.shape, -np.inf, np.float32)
            at = np.nonzero(new)
            found[at] = np.einsum("ij,ij->i", self.points[around[at]], queries[live[at[0]]])
            every = np.concatenate([scores[live], found], axis=1)
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            best = best[rows, np.argsort(-every[rows, best], axis=1)]
            scores[live] = every[rows, best]
            ids[live] = np.concatenate([ids[live], np.where(new, around, -1)], axis=1)[rows, best]
            done[live] = np.concatenate([done[live], ~new], axis=1)[rows, best]
            live = live[~done[live].all(axis=1)]
        return ids

    def _prune(self, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Up to `degree` of the proposed neighbours (-1: none) of each owner."""
        valid = (proposed >= 0) & (proposed != owners[:, None])
        there = self.points[np.maximum(proposed, 0)]
        near = np.where(valid, np.einsum("ijk,ik->ij", there, self.points[owners]), -np.inf)
        order = np.argsort(-near, axis=1)
        proposed, near = np.take_along_axis(proposed, order, 1), np.take_along_axis(near, order, 1)
        there = np.take_along_axis(there, order[:, :, None], 1)
        alive = near > -np.inf
        alive[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
        own = np.maximum(2 * (self.top - np.where(alive, near, 0)), 0)
        between = np.maximum(2 * (self.top - there @ there.transpose(0, 2, 1)), 0)
        kept = np.full((len(owners), self.degree), -1, np.int32)
        rows = np.arange(len(owners))
        for k in range(self.degree):
            first = alive.argmax(axis=1)
            some = alive[rows, first]
            if not some.any():
                break
            kept[some, k] = proposed[rows, first][some]
            alive &= self.slack**2 * between[rows, first] > own
            alive[rows, first] = False
        return kept

    def _insert(self, nodes: np.ndarray) -> None:
        found = self.search(self.points[nodes])
        self.edges[nodes] = self._prune(nodes, np.concatenate([found, self.edges[nodes]], axis=1))
        # Each new edge is also proposed the other way round.
        source = np.repeat(nodes, self.degree)
        target = self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        hit, start, size = np.unique(target, return_index=True, return_counts=True)
        by_size = np.argsort(size, kind="stable")
        while len(by_size):
            widest = self.degree + size[by_size]
            take = max(1, int(np.searchsorted(widest.astype(np.int64) ** 2 * np.arange(1, len(widest) + 1), 1 << 22)))
            part, by_size = by_size[:take], by_size[take:]
            wide = np.arange(int(size[part].max()))
            inside = wide < size[part][:, None]
            more = np.where(inside, source[np.minimum(start[part][:, None] + wide, len(source) - 1)], -1)
            self.edges[hit[part]] = self._prune(hit[part], np.concatenate([self.edges[hit[part]], more], axis=1))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _answers(graph: ProximityGraph, vectors: np.ndarray, owners: list, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """(query_id, vec_id, score) of the k best ids for each query in one shard, with scores
    from the original vectors in double precision."""
    found = graph.search(np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32))
    most = max(map(len, owners))
    ids = np.full((len(owners), most), -1, np.int64)
    for i, own in enumerate(owners):
        ids[i, : len(own)] = own
    near = np.where(found >= 0, np.einsum("ijk,ik->ij", vectors[np.maximum(found, 0)], queries), -np.inf)
    named = np.where(found[:, :, None] >= 0, ids[np.maximum(found, 0)], -1)
    scores = np.where((named >= 0) & (named != query_ids[:, None, None]), near[:, :, None], -np.inf)
    named, scores = named.reshape(len(queries), -1), scores.reshape(len(queries), -1)
    order = np.lexsort((named, -scores), axis=-1)[:, :k]
    named, scores = np.take_along_axis(named, order, 1), np.take_along_axis(scores, order, 1)
    real = scores > -np.inf
    return np.broadcast_to(query_ids[:, None], named.shape)[real], named[real], scores[real]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, shard_vectors: int = SHARD_VECTORS, beam: int = BEAM
) -> DataFrame:
    """The k vectors found with the largest inner product for every row that `is_query`
    selects: query_id, rank (from 1), vec_id and score. Ties go to the smaller vec_id.

    Vectors that are null, all zero or hold a null or non-finite component take no part, nor
    do rows without vec_id; of rows that repeat an id, the smallest vector counts. Vectors
    are compared with those of equal length only. With fewer than k candidates, all are
    returned. An empty table returns no rows."""
    spark = vectors.sparkSession
    ship_package(spark)
    width = max(beam, k + 1)
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    usable = stored(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks")), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be in an answer.
    place = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    distinct = usable.select("vec_id", "embedding").withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = stored(distinct.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vertices")
    shards = max(1, -(-distinct.count() // shard_vectors))
    vertices = distinct.select(F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "ids", "embedding")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = usable.where("asks").select(every_shard, F.lit(1).alias("asks"), F.array("vec_id").alias("ids"), "embedding")
    rows = vertices.unionByName(queries).withColumn("length", F.size("embedding"))
    rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("length", "asks")

    def per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, parts, owners, graph, matrix = None, [], [], None, None
        for whole in batches:
            for start in range(0, whole.num_rows, SIDE_BY_SIDE):
                batch = whole.slice(start, SIDE_BY_SIDE)
                lengths, asks = batch.column(4).to_numpy(), batch.column(1).to_numpy()
                cuts = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(asks) != 0)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
                    run = batch.slice(a, b - a)
                    if lengths[a] != length:
                        length, parts, owners, graph = lengths[a], [], [], None
                    values = run.column(3).flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.float64)
                    if not asks[a]:
                        parts.append(values)
                        owners += run.column(2).to_pylist()
                    elif parts:
                        if graph is None:
                            matrix = np.concatenate(parts)
                            graph = ProximityGraph(matrix, beam=width)
                        asked = run.column(2).flatten().to_numpy()
                        found = _answers(graph, matrix, owners, values, asked, k)
                        yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["query_id", "vec_id", "score"])

    found = rows.mapInArrow(per_shard, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
