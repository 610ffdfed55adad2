"""Hard negatives for contrastive training: rows of another label that score nearly as high
as an anchor's own positives.

Each vector is summed up by the mean and standard deviation of its segments: the whole
vector, its halves, quarters and eighths. Over a segment of n components, two vectors' inner
product lies within n * (product of means +- product of deviations). So summaries alone rule
out most rows for a request; those left are bounded again by finer segments, and only the
rest are scored in full. Nothing that could belong to an answer is ever left out.

Candidates are dealt to shards of bounded size. Requests pass through each shard in small
batches, and the best of all shards are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.rows import stored
from riskframe.session import ship_package

#: Segments of a vector at each level of refinement.
LEVELS = (1, 2, 4, 8)
#: Vectors count in steps of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores between these percentages of its positive.
LOW_PERCENT, HIGH_PERCENT = 80, 100
#: Candidates in a shard, on average, and requests compared with them at once.
SHARD_VECTORS, AT_ONCE = 8192, 64
_FAR = 2**63 - 1


def _edges(size: int, parts: int) -> list[int]:
    return [size * i // parts for i in range(parts + 1)]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each `embedding` by its whole-numbered `vector` and adds the means and the
    deviations of all segments, level by level."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding"))
        for size in pc.unique(lengths).to_pylist():
            run = batch.filter(pc.equal(lengths, size))
            values = run.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(run.num_rows, size)
            steps = np.clip(np.floor(values.astype(np.float64) * SCALE), -_FAR, _FAR)
            segments = [steps[:, a:b] for parts in LEVELS for a, b in pairwise(_edges(size, parts))]
            means = [x.mean(axis=1) if x.shape[1] else np.zeros(len(x)) for x in segments]
            deviations = [x.std(axis=1) if x.shape[1] else np.zeros(len(x)) for x in segments]

            def lists(matrix: np.ndarray) -> pa.ListArray:
                return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), matrix.ravel())

            yield pa.RecordBatch.from_arrays(
                [*run.columns[:3], lists(steps), lists(np.stack(means, axis=1)), lists(np.stack(deviations, axis=1))],
                names=["vec_id", "anchor", "label", "vector", "means", "deviations"],
            )


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; beyond 64 bits, the nearest such number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_FAR, _FAR).astype(np.int64)


class Rows:
    """Vectors of equal length with their labels and segment summaries."""

    def __init__(self, batch: pa.RecordBatch):
        def matrix(name: str) -> np.ndarray:
            return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

        self.ids = batch.column("vec_id").to_numpy()
        self.labels = batch.column("label").to_numpy()
        self.vectors, self.means, self.deviations = matrix("vector"), matrix("means"), matrix("deviations")
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))


def within_range(asked: Rows, rows: Rows, low: np.ndarray, high: np.ndarray, same: np.ndarray, k: int):
    """For each request (a row of `asked`): the k rows of largest score between `low` and
    `high`, of the same label or of another. Returns request numbers, ids and scores."""
    left = np.arange(len(rows.ids))
    open_pairs = (asked.labels[:, None] == rows.labels) == same[:, None]
    open_pairs &= ~same[:, None] | (asked.ids[:, None] != rows.ids)
    first = 0
    for parts in LEVELS:
        level = slice(first, first + parts)
        first += parts
        edges = _edges(asked.vectors.shape[1], parts)
        sizes = np.diff(edges)
        centre = (asked.means[:, level] * sizes) @ rows.means[left, level].T
        radius = (asked.deviations[:, level] * sizes) @ rows.deviations[left, level].T
        radius += 0.5 + 1e-9 * np.outer(asked.norms, rows.norms[left])  # for rounding
        least, most = centre - radius, centre + radius
        open_pairs &= (most >= low[:, None]) & (least <= high[:, None])
        # k rows surely within the range set a mark that others must be able to reach
        sure = np.where(open_pairs & (least >= low[:, None]) & (most <= high[:, None]), least, -np.inf)
        if sure.shape[1] >= k:
            open_pairs &= most >= np.partition(sure, -k, axis=1)[:, -k, None]
        some = open_pairs.any(axis=0)
        left, open_pairs = left[some], open_pairs[:, some]
    scores = _products(asked.vectors, rows.vectors[left])
    fits = open_pairs & (scores >= low[:, None]) & (scores <= high[:, None])
    request, at = np.nonzero(fits)
    found, ids = scores[request, at], rows.ids[left[at]]
    order = np.lexsort((ids, -found, request))
    request, found, ids = request[order], found[order], ids[order]
    place = np.arange(len(request)) - np.searchsorted(request, request)
    return request[place < k], ids[place < k], found[place < k]


def _search(rows: DataFrame, requests: DataFrame, k: int, shard_vectors: int) -> DataFrame:
    """The first k rows for every request: anchor_id, positive_id, vec_id, score and rank."""
    shards = max(1, -(-rows.count() // shard_vectors))
    columns = ["vec_id", "label", "vector", "means", "deviations"]
    nothing = [F.lit(None).cast("long").alias(c) for c in ("positive_id", "low", "high")]
    candidates = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), *columns, *nothing
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asking = requests.select(everywhere, F.lit(1).alias("asks"), *columns, "positive_id", "low", "high")
    dealt = candidates.unionByName(asking).withColumn("length", F.size("vector"))
    dealt = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("length", "asks")

    def per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, parts, known = None, [], None
        for whole in batches:
            lengths, asks = whole.column("length").to_numpy(), whole.column("asks").to_numpy()
            cuts = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
                if lengths[a] != length:
                    length, parts, known = lengths[a], [], None
                if not asks[a]:
                    parts.append(whole.slice(a, b - a))
                    continue
                if known is None and parts:
                    known = Rows(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
                for start in range(a, b if known else a, AT_ONCE):
                    batch = whole.slice(start, min(AT_ONCE, b - start))
                    low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
                    same = np.array(batch.column("positive_id").is_null())
                    request, ids, scores = within_range(Rows(batch), known, low, high, same, k)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id").take(pa.array(request)), batch.column("positive_id").take(pa.array(request)), pa.array(ids), pa.array(scores)],
                        names=["anchor_id", "positive_id", "vec_id", "score"],
                    )

    found = dealt.mapInArrow(per_shard, "anchor_id long, positive_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """For every row that `is_anchor` selects and each of its positives (the rows of its label
    with the highest scores), the first rows of another label whose score is between two
    percentages of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    A component x counts as floor(256 * x), and a score is the inner product of these whole
    numbers. Ties go to the smaller vec_id. Rows take no part when their id, label or vector
    is null, or a component is null or not finite; of rows that repeat an id, the smallest
    (by vector, then label) counts. Only vectors of equal length are compared. Fewer rows than asked for
    are all returned; a positive without negatives, a negative positive score among them,
    gives no row. An empty table returns none."""
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"), F.max("anchor").alias("anchor"))
    usable = usable.select("vec_id", "anchor", "row.label", "row.embedding")
    schema = "vec_id long, anchor boolean, label long, vector array<double>, means array<double>, deviations array<double>"
    rows = stored(usable.mapInArrow(_described, schema), "segment-summaries")
    anchors = rows.where("anchor")
    anything = {"positive_id": F.lit(None).cast("long"), "low": F.lit(-_FAR), "high": F.lit(_FAR)}
    own = _search(rows, anchors.withColumns(anything), positives, shard_vectors)
    own = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    own = stored(own, "positives")
    # Whole-number bounds: the low one rounds up, the high one down.
    score = F.col("positive_score").cast("decimal(28,0)")
    asked = own.join(anchors.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").withColumns({
        "low": F.least(F.ceil(score * low_percent / 100), F.lit(_FAR)).cast("long"),
        "high": F.least(F.floor(score * high_percent / 100), F.lit(_FAR)).cast("long"),
    })
    found = _search(rows, asked.withColumnRenamed("anchor_id", "vec_id"), negatives, shard_vectors)
    return found.join(own, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
