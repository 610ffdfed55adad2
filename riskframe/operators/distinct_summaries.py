"""Distinct accounts, devices, addresses and cards over any date range, from stored daily
summaries.

A summary is a sketch of fixed size that can be united with others: a value seen on several
dates, or loaded twice, still counts once. New rows are therefore summed up by themselves and
united with what is stored for their dates; earlier orders are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.sources.versioned import publish_table, read_version

ENTITIES = {"consumers": "consumer_id", "devices": "device_id", "addresses": "address_id", "cards": "card_id"}
#: 2 ** SKETCH_BITS counters: estimates are within about 0.8% in two of three cases, and
#: 5% is more than six times that.
SKETCH_BITS = 14
RANGES = (7, 28, 84)


def daily_summaries(log: DataFrame) -> DataFrame:
    """date and a sketch for each of ENTITIES; rows without a time are left out."""
    sketches = [F.hll_sketch_agg(column, F.lit(SKETCH_BITS)).alias(name) for name, column in ENTITIES.items()]
    return log.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date")).agg(*sketches)


def add_to_summaries(new_rows: DataFrame, root: str) -> DataFrame:
    """Adds order-log rows, late and repeated ones included, to the summaries at ``root`` (one
    row per date) and returns them. Adding the same rows again changes nothing."""
    summaries = daily_summaries(new_rows)
    stored = read_version(new_rows.sparkSession, root)
    if stored is not None:
        united = [F.hll_union_agg(name).alias(name) for name in ENTITIES]
        summaries = stored.unionByName(summaries).groupBy("date").agg(*united)
    return publish_table(summaries, root)


def distinct_between(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """One row with the estimates for the dates from ``first`` to ``last``."""
    days = read_version(spark, root).where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(n)), F.lit(0)).alias(n) for n in ENTITIES])


def distinct_in_ranges(summaries: DataFrame, ranges=RANGES) -> DataFrame:
    """Per date and number of days: the estimates for that many dates, ending with the date."""
    numbered = summaries.withColumn("day", F.datediff("date", F.lit("1970-01-01").cast("date")))
    # One row per calendar date.
    spans = {days: W.orderBy("day").rangeBetween(1 - days, 0) for days in ranges}
    found = [
        F.struct(F.lit(days).alias("days"), *[F.hll_sketch_estimate(F.hll_union_agg(n).over(span)).alias(n) for n in ENTITIES])
        for days, span in spans.items()
    ]
    return numbered.select("date", F.array(*found).alias("found")).select("date", F.inline("found"))
