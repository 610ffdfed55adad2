"""Accounts, devices, cards and addresses tied to reported fraud, and what blocking each
from its first fraud dispute on would have saved and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.disputes import CHARGEBACK_LABELS_SQL, DISPUTE_STATES_SQL
from riskframe.operators.joins import skewed_lookup
from riskframe.operators.order_log import CURRENT_ORDERS_SQL
from riskframe.session import cut_lineage

ENTITIES = {"consumer": "consumer_id", "device": "device_id", "card": "card_id", "address": "address_id"}


def entity_blocklist(labeled: DataFrame, states: DataFrame) -> DataFrame:
    """One row per entity with a fraud dispute on one of its orders: when it would have been
    blocked, its fraudulent orders, and its orders after that time with the dispute cost
    saved and the order value lost, in cents. Each entity is judged alone."""
    reported = states.where(F.col("is_fraud") == 1).groupBy("delivery_id").agg(F.min("opened_at").alias("reported_at"))
    orders = labeled.join(reported, "delivery_id", "left")
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("entity_type"), F.col(key).cast("bigint").alias("entity_id")) for kind, key in ENTITIES.items()
    ])
    fraud = (F.col("is_fraudulent_chargeback") == 1).alias("fraud")
    uses = orders.select(F.inline(pairs), "created_at", fraud, "reported_at", "chargeback_cost", "gov").where(F.col("entity_id").isNotNull())
    uses = cut_lineage(uses.withColumn("entity", F.concat_ws(":", "entity_type", "entity_id")))
    blocked = cut_lineage(uses.where("fraud").groupBy("entity").agg(F.min("reported_at").alias("blocked_from")))
    keys = ["entity_type", "entity_id", "blocked_from"]
    # A shared device or account may carry a large part of all orders.
    rows = skewed_lookup(uses, blocked, "entity").withColumn("later", F.coalesce(F.col("created_at") > F.col("blocked_from"), F.lit(False)))
    lost, saved = F.col("later") & ~F.col("fraud"), F.col("later") & F.col("fraud")
    return rows.groupBy(*keys).agg(
        F.count_if("fraud").alias("fraud_orders"),
        F.count_if("later").alias("later_orders"),
        F.count_if(saved).alias("later_fraudulent"),
        F.coalesce(F.sum(F.when(saved, F.col("chargeback_cost"))), F.lit(0)).cast("bigint").alias("money_saved"),
        F.coalesce(F.sum(F.when(lost, F.col("gov"))), F.lit(0)).cast("bigint").alias("revenue_lost"),
    )


_USES_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS entity_type, {key} AS entity_id, * FROM o WHERE {key} IS NOT NULL" for kind, key in ENTITIES.items()
)

ENTITY_BLOCKLIST_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), s AS ({DISPUTE_STATES_SQL}), lab AS ({CHARGEBACK_LABELS_SQL}),
o AS (SELECT cur.*, lab.is_fraudulent_chargeback AS fraud, lab.chargeback_cost FROM cur JOIN lab USING (delivery_id)),
u AS ({_USES_SQL}),
b AS (SELECT entity_type, entity_id, min(s.opened_at) AS blocked_from
      FROM u JOIN s ON s.delivery_id = u.delivery_id AND s.is_fraud = 1 GROUP BY ALL)
SELECT b.entity_type, b.entity_id, b.blocked_from, count(*) FILTER (WHERE fraud = 1) AS fraud_orders,
       count(*) FILTER (WHERE created_at > blocked_from) AS later_orders,
       count(*) FILTER (WHERE created_at > blocked_from AND fraud = 1) AS later_fraudulent,
       CAST(coalesce(sum(chargeback_cost) FILTER (WHERE created_at > blocked_from AND fraud = 1), 0) AS BIGINT) AS money_saved,
       CAST(coalesce(sum(gov) FILTER (WHERE created_at > blocked_from AND fraud = 0), 0) AS BIGINT) AS revenue_lost
FROM b JOIN u ON u.entity_type = b.entity_type AND u.entity_id = b.entity_id GROUP BY ALL
"""
