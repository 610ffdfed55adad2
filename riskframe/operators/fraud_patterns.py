"""Attribute combinations common among fraudulent orders, as candidates for new risk rules.

Frequent-pattern trees find every combination that enough fraudulent orders share. To see how
often each is fraud, all orders are reduced to the attributes that occur in some pattern; equal
ones are counted once, and the patterns are then matched with these few combinations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import trim_text
from riskframe.session import cut_lineage

#: Percent of the fraudulent orders that must share a pattern.
LEAST_PERCENT = 2


def _recent_declines(orders: DataFrame, failures: DataFrame) -> DataFrame:
    """delivery_id and decline: the codes of the account's declines in the 24 hours before each
    order. Attempts are reduced to their first and last in each hour, which decide whether
    any of them is in time, and meet the orders of their own day and the next."""
    code = F.lower(trim_text("decline_code"))
    known = failures.select("consumer_id", "attempted_at", code.alias("decline")).where("consumer_id IS NOT NULL AND decline <> ''")
    hourly = known.groupBy("consumer_id", "decline", F.date_trunc("hour", "attempted_at").alias("hour")).agg(
        F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at")
    )
    day = F.to_date("hour")
    near = hourly.withColumn("day", F.explode(F.array(day, F.date_add(day, 1))))
    placed = orders.select("delivery_id", "consumer_id", "created_at", F.to_date("created_at").alias("day"))
    since = F.col("created_at") - F.make_dt_interval(hours=F.lit(24))
    in_time = (F.col("first_at") < F.col("created_at")) & (F.col("last_at") >= since)
    return placed.join(near, ["consumer_id", "day"]).where(in_time).select("delivery_id", "decline").distinct()


def order_items(labeled: DataFrame, failures: DataFrame) -> DataFrame:
    """Per order: is_fraudulent_chargeback and items, its attributes as texts such as
    ``hour=17``. Null and empty attributes give none; an order can have several declines."""
    declines = _recent_declines(labeled, failures).groupBy("delivery_id").agg(F.collect_list("decline").alias("declines"))
    platform = F.nullif(F.lower(trim_text("platform")), F.lit(""))
    values = {"platform": platform, "hour": F.hour("created_at"), **{k: F.col(k) for k in ("device_id", "address_id", "card_id")}}
    single = F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in values.items()]))
    declined = F.transform(F.coalesce("declines", F.array().cast("array<string>")), lambda d: F.concat(F.lit("decline="), d))
    return labeled.join(declines, "delivery_id", "left").select("is_fraudulent_chargeback", F.concat(single, declined).alias("items"))


def fraud_patterns(items: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every set of items that at least ``least_percent`` of the fraudulent orders have: pattern
    (the items in text order), fraudulent and orders that have them all, and fraud_rate.
    Without fraudulent orders there is no row."""
    items = cut_lineage(items)
    fraudulent = items.where("is_fraudulent_chargeback = 1").select("items")
    total = fraudulent.count()
    least = max(1, -(-total * least_percent // 100))
    # Half an order below the bound, so that rounding cannot move it.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(1, total)).fit(fraudulent)
    patterns = cut_lineage(model.freqItemsets.select(F.sort_array("items").alias("pattern")))
    # An order has few attributes, so at most some 100 / least_percent times as many are frequent.
    frequent = patterns.where(F.size("pattern") == 1).agg(F.flatten(F.collect_list("pattern")).alias("frequent"))
    kept = F.sort_array(F.array_intersect("items", "frequent")).alias("kept")
    baskets = items.crossJoin(F.broadcast(frequent)).select(kept, "is_fraudulent_chargeback").groupBy("kept").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_fraudulent_chargeback").alias("fraudulent")
    )
    within = F.size(F.array_except("pattern", "kept")) == 0
    found = patterns.join(baskets, within).groupBy("pattern").agg(
        F.sum("fraudulent").cast("bigint").alias("fraudulent"), F.sum("orders").cast("bigint").alias("orders")
    )
    return found.select(
        F.array_join("pattern", " & ").alias("pattern"), "fraudulent", "orders", (F.col("fraudulent") / F.col("orders")).alias("fraud_rate")
    )
