"""Evidence for open disputes: what the account ordered before without a dispute.

A customer who has long ordered on the same device, to the same address and with the same
card is strong evidence against a claim of fraud. The counts are running sums along each
consumer's timeline, so an account with a large part of all orders spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.disputes import CHARGEBACK_LABELS_SQL, DISPUTE_STATES_SQL
from riskframe.operators.joins import skewed_lookup
from riskframe.operators.order_log import CURRENT_ORDERS_SQL
from riskframe.operators.timeline import keyed_running_sums
from riskframe.session import cut_lineage

OPEN_STATUSES = ["needs_response", "under_review"]
_MATCHES = {"same_device": "device_id", "same_address": "address_id", "same_card": "card_id"}


def dispute_evidence(labeled: DataFrame, states: DataFrame) -> DataFrame:
    """Per open dispute: the cents at stake, and the consumer's earlier undisputed orders:
    all of them, and those with the disputed order's device, address and card.

    The counts are null when the dispute's order is unknown or has no time."""
    disputes = states.where(F.col("status").isin(OPEN_STATUSES))
    disputes = cut_lineage(disputes.select("dispute_id", "delivery_id", "status", "reason_norm", "amount", "fee"))
    disputed = disputes.select("delivery_id").distinct().withColumn("asks", F.lit(True))
    orders = labeled.select("delivery_id", "consumer_id", "created_at", "gov", "received_chargeback", *_MATCHES.values())
    orders = cut_lineage(orders.join(disputed, "delivery_id", "left"))
    timed = orders.where(F.col("created_at").isNotNull() & (F.col("asks") | (F.col("received_chargeback") == 0)))
    # Accounts without an open dispute need no timeline.
    accounts = cut_lineage(timed.where("asks").select("consumer_id").where(F.col("consumer_id").isNotNull()).distinct())
    own = skewed_lookup(timed, accounts, "consumer_id")
    kinds = [F.struct(F.lit("past_orders").alias("kind"), F.lit(0).cast("bigint").alias("entity"))]
    kinds += [F.struct(F.lit(name).alias("kind"), F.col(key).cast("bigint").alias("entity")) for name, key in _MATCHES.items()]
    past = F.when(F.col("asks"), 0).otherwise(1)
    events = own.select("delivery_id", "consumer_id", "created_at", past.alias("past"), F.inline(F.array(*kinds)))
    events = events.where(F.col("entity").isNotNull())
    # At equal times a disputed order comes first, so only strictly earlier orders count.
    order = [F.col("created_at"), F.col("past")]
    counted = keyed_running_sums(events, ["consumer_id", "kind", "entity"], order, {"before": F.col("past")}, "created_at")
    names = ["past_orders", *_MATCHES]
    per_order = counted.where(F.col("past") == 0).groupBy("delivery_id").agg(
        *[F.max(F.when(F.col("kind") == n, F.col("before"))).alias(n) for n in names]
    )
    known = orders.where("asks").select("delivery_id", "gov", F.col("created_at").isNotNull().alias("timed"))
    joined = disputes.join(known, "delivery_id", "left").join(per_order, "delivery_id", "left")
    return joined.select(
        "dispute_id", "delivery_id", "status", "reason_norm",
        (F.coalesce("amount", "gov") + F.col("fee")).cast("bigint").alias("at_stake"),
        *[F.when(F.col("timed"), F.coalesce(n, F.lit(0))).cast("bigint").alias(n) for n in names],
    )


DISPUTE_EVIDENCE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), s AS ({DISPUTE_STATES_SQL}), lab AS ({CHARGEBACK_LABELS_SQL}),
good AS (SELECT cur.* FROM cur JOIN lab USING (delivery_id) WHERE received_chargeback = 0),
n AS (SELECT o.delivery_id, count(p.delivery_id) AS past_orders,
             count(p.delivery_id) FILTER (WHERE p.device_id = o.device_id) AS same_device,
             count(p.delivery_id) FILTER (WHERE p.address_id = o.address_id) AS same_address,
             count(p.delivery_id) FILTER (WHERE p.card_id = o.card_id) AS same_card
      FROM cur o LEFT JOIN good p ON p.consumer_id = o.consumer_id AND p.created_at < o.created_at
      WHERE o.created_at IS NOT NULL AND o.delivery_id IN (SELECT delivery_id FROM s)
      GROUP BY o.delivery_id)
SELECT s.dispute_id, s.delivery_id, s.status, s.reason_norm,
       CAST(coalesce(s.amount, cur.gov) + s.fee AS BIGINT) AS at_stake,
       n.past_orders, n.same_device, n.same_address, n.same_card
FROM s LEFT JOIN cur ON cur.delivery_id = s.delivery_id LEFT JOIN n ON n.delivery_id = s.delivery_id
WHERE s.status IN ('needs_response', 'under_review')
"""
