"""Mixing sources to target weights along a curriculum.

Every source follows a weight schedule over training progress (0 to 1), given as knots of a
piecewise linear function. The integral of the schedule is the source's weight in the whole
mix. A source's words are consumed in a shuffled order, in whole passes and a last partial
one, until its target is met; the share of the target consumed so far, put through the
inverse of the integrated schedule, is the training position of a document. Sorting by
position gives the curriculum.

Running totals are taken within slices of a source's shuffled order and offset by the
totals of earlier slices, so a source with a large part of all rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.rows import row_key, stored, whole_rows

WORD = r"[^\x20\x09-\x0D]+"
#: Knots (progress, weight) for the first, second and third source, then repeating. They
#: integrate to 3, 1 and 2: the first fades out, the second and third grow.
SCHEDULES = (
    ((0.0, 4.0), (1.0, 2.0)),
    ((0.0, 0.5), (1.0, 1.5)),
    ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)),
)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: No document is taken more often than this.
MAX_REPEATS = 2
#: Slices of a source's shuffled order, as a power of two.
SLICE_BITS = 10


def _integrals(knots) -> tuple[float, list[tuple[float, float, float, float]]]:
    """The schedule's integral, and per segment: integral before it, start, weight at the
    start, slope."""
    done, parts = 0.0, []
    for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
        parts.append((done, t0, w0, (w1 - w0) / (t1 - t0)))
        done += (w0 + w1) / 2 * (t1 - t0)
    if done <= 0 or any(w < 0 for _, w in knots):
        raise ValueError("a schedule needs weights of at least 0 and an integral above 0")
    return done, parts


def _position(share: Column, schedules, which: Column) -> Column:
    """Progress at which a source has used `share` of its demand."""
    tables = []
    for knots in schedules:
        total, parts = _integrals(knots)
        tables.append(
            F.array(*[
                F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(("done", "start", "weight", "slope"), (d / total, t, w / total, s / total))])
                for d, t, w, s in parts
            ])
        )
    segment = F.element_at(F.filter(F.element_at(F.array(*tables), which), lambda s: s["done"] <= share), -1)
    left = share - segment["done"]
    root = F.sqrt(F.greatest(F.lit(0.0), F.pow(segment["weight"], 2) + 2 * segment["slope"] * left))
    return F.least(F.lit(1.0), segment["start"] + F.coalesce(F.try_divide(2 * left, segment["weight"] + root), F.lit(0.0)))


def _targets(slices: DataFrame, schedules, share: float, max_repeats: float) -> DataFrame:
    """Per source: size, schedule number and target.

    A target is the source's weight times one common level, or `max_repeats` times its size
    where that is less. With sources in order of size by weight, the level is the largest
    that any prefix of capped sources leaves for the others."""
    weights = F.array(*[F.lit(_integrals(k)[0]) for k in schedules])
    per_source = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    # These windows run over one row per source.
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    ranked = per_source.withColumn("schedule", ((F.row_number().over(by_name) - 1) % len(schedules) + 1).cast("int"))
    ranked = ranked.withColumn("weight", F.element_at(weights, F.col("schedule"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    by_cap = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, W.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "schedule", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, schedules=SCHEDULES, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """What the mix takes of every document.

    Sources in code-point order, null last, follow `schedules` in turn. Returns doc_id, size
    (words), source_size, target (both of the source), taken (words taken, repeats counted),
    positions (training progress at each pass that takes words of it), position (the first
    of them, null if none) and row_key. The document at which a source's demand ends is
    taken in part. A null or empty text has size 0 and is never taken. The same rows give
    the same mix, however they are partitioned. An empty table returns no rows."""
    key = row_key(docs)
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("row_key")
    )
    # A text key for the source joins without null-safe conditions.
    sizes = sizes.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    sizes = stored(sizes.withColumn("slice", F.shiftrightunsigned("row_key", 64 - SLICE_BITS)), "mix-sizes")
    slices = sizes.groupBy("source", "source_key", "slice").agg(F.sum("size").alias("slice_size"))
    targets = _targets(slices, schedules, share, max_repeats)
    targets = targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = W.partitionBy("source_key").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = slices.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).join(targets, "source_key")
    rows = sizes.join(slices.drop("source", "slice_size"), ["source_key", "slice"])
    in_slice = W.partitionBy("source_key", "slice").orderBy("row_key").rowsBetween(W.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rows = rows.withColumn("before", before).withColumn("passes", passes).withColumn(
        "rest", F.floor("target") - F.col("passes") * F.col("source_size")
    )
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    rows = rows.withColumn("taken", F.col("size") * F.col("passes") + last)
    times = F.when(F.col("size") > 0, F.col("passes") + (last > 0).cast("long")).otherwise(0)
    starts = F.transform(
        F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda n: _position((F.col("before") + n * F.col("source_size")) / F.col("target"), schedules, F.col("schedule")),
    )
    return rows.withColumn("positions", starts).select(
        "doc_id", "size", "source_size", "target", "taken", F.try_element_at("positions", F.lit(1)).alias("position"), "positions", "row_key"
    )


def curriculum(docs: DataFrame) -> DataFrame:
    """The mix of all documents, range-sorted by training position; documents that the mix
    leaves out come last."""
    return mix_sources(docs).drop("row_key").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it: one row for each
    pass. Texts stay whole; a document taken in part counts if at least half of it is taken.
    Repeated rows share one decision."""
    mix = mix_sources(docs, **options)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    mix = mix.where("taken > 0").groupBy("row_key").agg(F.max(F.slice("positions", F.lit(1), copies)).alias("passes"))
    rows = whole_rows(docs).join(mix, "row_key").select("row", "row_key", F.explode("passes").alias("position"))
    return rows.orderBy("position", "row_key").select("row.*")
