"""Training rows for the fraud model that know no more than was known at order time.

The history features count every chargeback of earlier orders, also those that were reported
only later. A model trained on them looks ahead. Here a disputed order counts from the moment
its first dispute was opened: orders and dispute openings are put on one timeline per account,
device, card and address, and each order takes the number of openings before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.timeline import keyed_running_sums
from riskframe.session import cut_lineage

#: Each count and the key that orders share.
KNOWN_COUNTS = {
    "known_consumer_chargebacks": "consumer_id",
    "known_device_chargebacks": "device_id",
    "known_card_chargebacks": "card_id",
    "known_address_chargebacks": "address_id",
}
FEATURES = [
    "platform", "gov", "risk_score", "consumer_age_days", "cx_order_num", "cx_unique_addresses",
    "unique_address_past_1day", "unique_address_past_7day", "fail_charges_1hr", "fail_charges_1d", "fail_charges_7d",
    "device_deliveries",
]


def known_chargebacks(orders: DataFrame, states: DataFrame) -> DataFrame:
    """delivery_id and, for each key in ``KNOWN_COUNTS``, how many other orders with the same
    key had a dispute opened before this order was placed; null for a null key. Orders without
    a time have no row, but their disputes count for others."""
    opened = states.groupBy("delivery_id").agg(F.min("opened_at").alias("opened_at"))
    # The running counts read these rows more than once.
    orders = cut_lineage(orders.select("delivery_id", "created_at", *KNOWN_COUNTS.values()).join(opened, "delivery_id", "left"))
    # Within an instant orders come first: a dispute opened just then isn't known yet.
    moments = F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(0).alias("opening")),
        F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("opening")),
    )
    keys = F.array(*[F.struct(F.lit(name).alias("name"), F.col(key).cast("bigint").alias("key")) for name, key in KNOWN_COUNTS.items()])
    own = (F.col("opened_at") < F.col("created_at")).cast("int")
    events = orders.select("delivery_id", F.coalesce(own, F.lit(0)).alias("own"), F.inline(moments), keys.alias("keys"))
    events = events.where(F.col("at").isNotNull()).select("delivery_id", "own", "at", "opening", F.inline("keys"))
    events = events.where(F.col("key").isNotNull())
    order = [F.col("at"), F.col("opening"), F.col("delivery_id")]
    known = keyed_running_sums(events, ["name", "key"], order, {"known": F.col("opening")}, "at").where(F.col("opening") == 0)
    return known.groupBy("delivery_id").agg(
        *[F.max(F.when(F.col("name") == name, F.col("known") - F.col("own"))).cast("bigint").alias(name) for name in KNOWN_COUNTS]
    )


def point_in_time_training_set(enriched: DataFrame, states: DataFrame) -> DataFrame:
    """One row per order with a time: history features that use no dispute, the four counts of
    known chargebacks, and is_fraudulent_chargeback, the target. ``enriched`` holds all current
    orders with their history features and is read twice; ``states`` the dispute states."""
    rows = enriched.where(F.col("created_at").isNotNull()).select("delivery_id", "created_at", *FEATURES, "is_fraudulent_chargeback")
    rows = rows.join(known_chargebacks(enriched, states), "delivery_id", "left")
    return rows.select("delivery_id", "created_at", *FEATURES, *KNOWN_COUNTS, "is_fraudulent_chargeback")


def _reference_sql() -> str:
    from riskframe.operators.disputes import DISPUTE_STATES_SQL
    from riskframe.operators.features import HISTORY_FEATURES_BUILD_SQL

    counts = [
        f"CASE WHEN h.{key} IS NOT NULL THEN (SELECT count(DISTINCT o.delivery_id) FROM bad o WHERE o.{key} = h.{key} "
        f"AND o.delivery_id <> h.delivery_id AND o.opened_at < h.created_at) END AS {name}"
        for name, key in KNOWN_COUNTS.items()
    ]
    return f"""
WITH h AS ({HISTORY_FEATURES_BUILD_SQL}), s AS ({DISPUTE_STATES_SQL}),
bad AS (SELECT h.*, s.opened_at FROM h JOIN s ON s.delivery_id = h.delivery_id)
SELECT delivery_id, created_at, {", ".join(FEATURES)},
       {", ".join(counts)}, is_fraudulent_chargeback
FROM h WHERE created_at IS NOT NULL
"""


POINT_IN_TIME_TRAINING_SET_SQL = _reference_sql()
