"""Device ids that are probably one device under a new id.

A device's traces are the accounts, cards and addresses it was used with. Two devices whose
traces agree by a share t must have one in common among the rarest (1 - t) of each, so only
those few are compared: very common traces pair hardly any devices, and no pair is missed.
Devices with far more traces than all others can have no partner and are left out first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.operators.clusters import LINK_KEYS
from riskframe.operators.joins import skewed_lookup
from riskframe.session import cut_lineage

LEAST_SIMILARITY = 0.7
TRACES = ["consumer_id", *[k for k in LINK_KEYS if k != "device_id"]]
#: One device in so many is compared with all others when the share of pairs found is measured.
MEASURED = 50


def device_traces(current: DataFrame) -> DataFrame:
    """The distinct device_id and trace of all orders; equal numbers of different kinds differ."""
    traces = F.array_compact(F.array(*[F.concat(F.lit(k[:2]), F.col(k).cast("string")) for k in TRACES]))
    return current.where(F.col("device_id").isNotNull()).select("device_id", F.explode(traces).alias("trace")).distinct()


def _least_shared(size, least: float):
    """Traces that a device of some size must share with a partner: least * size, rounded up."""
    return F.ceil(F.round(size * least, 6))


def _verified(pairs: DataFrame, traces: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """The device pairs whose traces agree by ``least`` or more, with the exact figures."""
    of_a = traces.withColumnRenamed("device_id", "device_a")
    of_b = traces.withColumnRenamed("device_id", "device_b")
    shared = pairs.join(of_a, "device_a").join(of_b, ["device_b", "trace"]).groupBy("device_a", "device_b").agg(F.count(F.lit(1)).alias("shared"))
    for side in ("device_a", "device_b"):
        shared = shared.join(sizes.select(F.col("device_id").alias(side), F.col("size").alias(f"size_{side[-1]}")), side)
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("device_a", "device_b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= least)


def device_relinking(current: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of devices (device_a < device_b) with shared traces, and similarity: shared / all
    traces that at least one of them has. Orders without device are left out."""
    traces = cut_lineage(device_traces(current))
    sizes = traces.groupBy("device_id").agg(F.count(F.lit(1)).alias("size"))
    # Partners' sizes differ by less than one level, so they are on the same level or the next.
    levels = cut_lineage(sizes.withColumn("level", F.floor(F.log(F.col("size").cast("double")) / -math.log(least))))
    peopled = levels.groupBy("level").agg(F.count(F.lit(1)).alias("devices"))  # a few dozen rows
    around = peopled.select(F.explode(F.array(*[F.col("level") + i for i in (-1, 0, 1)])).alias("level"), "devices")
    around = around.groupBy("level").agg(F.sum("devices").alias("devices")).where("devices > 1")
    sizes = cut_lineage(levels.join(F.broadcast(around), "level", "left_semi").drop("level"))
    traces = cut_lineage(traces.join(sizes, "device_id"))
    usual = cut_lineage(traces.groupBy("trace").agg(F.count(F.lit(1)).alias("devices")).where("devices > 1"))
    # Traces of one device pair nobody. They are the rarest, so they take the first places.
    common = skewed_lookup(traces, usual, "trace")
    held = common.groupBy("device_id").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(W.partitionBy("device_id").orderBy("devices", "trace")) + F.col("size") - F.col("held")
    rare = common.join(held, "device_id").withColumn("place", place)
    rare = cut_lineage(rare.where(F.col("place") <= F.col("size") - _least_shared(F.col("size"), least) + 1).select("device_id", "trace", "size"))
    a = rare.select("trace", F.col("device_id").alias("device_a"), F.col("size").alias("size_a"))
    b = rare.select("trace", F.col("device_id").alias("device_b"), F.col("size").alias("size_b"))
    fits = (F.col("size_a") >= _least_shared(F.col("size_b"), least)) & (F.col("size_b") >= _least_shared(F.col("size_a"), least))
    pairs = a.join(b, "trace").where((F.col("device_a") < F.col("device_b")) & fits).select("device_a", "device_b").distinct()
    return _verified(pairs, traces.select("device_id", "trace"), sizes, least)


def share_found(links: DataFrame, current: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row: pairs (similar ones of one device in MEASURED, by comparing it with every
    device that shares any trace), found (those among ``links``) and share_found."""
    traces = cut_lineage(device_traces(current))
    sizes = cut_lineage(traces.groupBy("device_id").agg(F.count(F.lit(1)).alias("size")))
    asked = traces.where(F.pmod(F.xxhash64("device_id"), F.lit(MEASURED)) == 0).withColumnRenamed("device_id", "asked")
    met = asked.join(traces, "trace").where("asked <> device_id")
    pairs = met.select(F.least("asked", "device_id").alias("device_a"), F.greatest("asked", "device_id").alias("device_b")).distinct()
    true_pairs = _verified(pairs, traces, sizes, least).select("device_a", "device_b")
    found = true_pairs.join(links.select("device_a", "device_b", F.lit(1).alias("hit")), ["device_a", "device_b"], "left")
    return found.agg(F.count(F.lit(1)).alias("pairs"), F.count("hit").alias("found")).withColumn("share_found", F.try_divide("found", "pairs"))
