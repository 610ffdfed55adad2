"""Orders that follow declines on another card of the same account within an hour: the trace
of card testing that succeeded.

Orders and declines meet by account and clock hour, each decline in its own hour and the
next, so an account with very many rows spreads over as many tasks as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.order_log import CURRENT_ORDERS_SQL

DECLINE_COLUMNS = ["consumer_id", "card_id", "attempt_id", "attempted_at"]


def card_declines(failures: DataFrame) -> DataFrame:
    """The distinct failed charges whose account and card are known."""
    known = failures.where(F.col("consumer_id").isNotNull() & F.col("card_id").isNotNull())
    return known.select(*DECLINE_COLUMNS).dropDuplicates()


def orders_after_declines(orders: DataFrame, declines: DataFrame) -> DataFrame:
    """Every pair of an order and a decline, on another card of its account, at most an hour
    before it: delivery_id, consumer_id, card_id and created_at of the order, attempt_id,
    attempted_at and declined_card. A decline at the very time of the order is no pair."""
    hour = F.make_dt_interval(hours=F.lit(1))
    own_hour = F.date_trunc("hour", "attempted_at")
    placed = orders.select("delivery_id", "consumer_id", "card_id", "created_at", F.date_trunc("hour", "created_at").alias("hour"))
    declined = declines.select(
        "consumer_id", F.col("card_id").alias("declined_card"), "attempt_id", "attempted_at",
        F.explode(F.array(own_hour, own_hour + hour)).alias("hour"),
    )
    return placed.join(declined, ["consumer_id", "hour"]).where(
        (F.col("attempted_at") < F.col("created_at"))
        & (F.col("attempted_at") >= F.col("created_at") - hour)
        & (F.col("declined_card") != F.col("card_id"))
    ).drop("hour")


def decline_alerts(orders: DataFrame, declines: DataFrame) -> DataFrame:
    """One row per order with such a decline: delivery_id, consumer_id, card_id, created_at,
    declines (attempts), declined_cards and last_declined_at."""
    return orders_after_declines(orders, declines).groupBy("delivery_id").agg(
        *[F.first(c).alias(c) for c in ("consumer_id", "card_id", "created_at")],
        F.count_distinct(F.struct("attempt_id", "attempted_at")).alias("declines"),
        F.count_distinct("declined_card").alias("declined_cards"),
        F.max("attempted_at").alias("last_declined_at"),
    )


DECLINE_ALERTS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT o.delivery_id, o.consumer_id, o.card_id, o.created_at, count(DISTINCT (f.attempt_id, f.attempted_at)) AS declines,
       count(DISTINCT f.card_id) AS declined_cards, max(f.attempted_at) AS last_declined_at
FROM cur o JOIN failed_charges f ON f.consumer_id = o.consumer_id AND f.card_id <> o.card_id
  AND f.attempted_at < o.created_at AND f.attempted_at >= o.created_at - INTERVAL 1 HOUR
GROUP BY o.delivery_id, o.consumer_id, o.card_id, o.created_at
"""
