"""Consumer, device, cohort and weekly views of labeled current orders, plus approximate
monitoring aggregates that stay cheap over all history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.calendar import week_start
from riskframe.functions.stats import safe_rate


def _rates(df: DataFrame, key) -> DataFrame:
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_fraudulent_chargeback").cast("bigint").alias("fraudulent")
    )
    return agg.withColumn("fraud_rate", safe_rate("fraudulent", "orders"))


def weekly_chargeback_cost(labeled: DataFrame) -> DataFrame:
    """Per order week (Monday start): orders, disputed, fraudulent, cost and order value in
    cents and the cost's share of order value."""
    timed = labeled.where(F.col("created_at").isNotNull())
    agg = timed.groupBy(week_start(F.to_date("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("received_chargeback").cast("bigint").alias("disputed"),
        F.sum("is_fraudulent_chargeback").cast("bigint").alias("fraudulent"),
        F.coalesce(F.sum("chargeback_cost"), F.lit(0)).cast("bigint").alias("cost_cents"),
        F.coalesce(F.sum("gov"), F.lit(0)).cast("bigint").alias("gov_cents"),
    )
    return agg.withColumn(
        "cost_share", F.try_divide(F.col("cost_cents").cast("double"), F.col("gov_cents").cast("double"))
    )


def consumer_risk_profile(labeled: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per consumer with a current order: orders, first and last order time, value,
    disputes, fraud, cost, distinct devices, addresses and cards, and failed attempts.

    Both sides are reduced to one row per consumer before the join, so a hot consumer
    costs one row there; distinct counts are partially aggregated per key first.
    """
    prof = labeled.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.coalesce(F.sum("gov"), F.lit(0)).cast("bigint").alias("gov_cents"),
        F.sum("received_chargeback").cast("bigint").alias("disputed"),
        F.sum("is_fraudulent_chargeback").cast("bigint").alias("fraudulent"),
        F.coalesce(F.sum("chargeback_cost"), F.lit(0)).cast("bigint").alias("cost_cents"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("address_id").alias("addresses"),
        F.count_distinct("card_id").alias("cards"),
    )
    attempts = (
        failures.where(F.col("consumer_id").isNotNull())
        .select("consumer_id", "attempt_id", "attempted_at")
        .dropDuplicates()
        .groupBy("consumer_id")
        .agg(F.count(F.lit(1)).alias("failed_attempts"))
    )
    return prof.join(attempts, "consumer_id", "left").withColumn(
        "failed_attempts", F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint")
    )


def device_sharing(labeled: DataFrame) -> DataFrame:
    """Devices used by two or more consumers: consumers, orders, fraud and first/last seen."""
    agg = labeled.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_distinct("consumer_id").alias("consumers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_fraudulent_chargeback").cast("bigint").alias("fraudulent"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return agg.where(F.col("consumers") >= 2).select(
        "device_id", "consumers", "orders", "fraudulent", safe_rate("fraudulent", "orders").alias("fraud_rate"),
        "first_seen", "last_seen",
    )


def new_address_first_order_risk(sequences: DataFrame) -> DataFrame:
    """Fraud rate of first orders, first orders to a new address and orders to a known
    address. ``sequences`` carries order numbers and the fraud label."""
    n, a = F.col("cx_order_num"), F.col("cx_address_order_num")
    seg = (
        F.when(n.isNull(), "unknown")
        .when(n == 1, "first_order")
        .when(a.isNull(), "unknown")
        .when(a == 1, "new_address")
        .otherwise("known_address")
    )
    return _rates(sequences, seg.alias("segment"))


def consumer_age_cohorts(aged: DataFrame) -> DataFrame:
    """Fraud rate by consumer age band at order time: 0, 1-7, 8-30, 31-90, 91+ days."""
    d = F.col("consumer_age_days")
    band = (
        F.when(d.isNull(), "unknown")
        .when(d <= 0, "0")
        .when(d <= 7, "1-7")
        .when(d <= 30, "8-30")
        .when(d <= 90, "31-90")
        .otherwise("91+")
    )
    return _rates(aged, band.alias("band"))


def approx_daily_distinct_entities(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: exact orders and HyperLogLog estimates of distinct consumers,
    devices, addresses and cards (fixed-size sketches, mergeable across partitions)."""
    timed = current.where(F.col("created_at").isNotNull())
    return timed.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.approx_count_distinct(c, rsd).alias(n) for c, n in
          [("consumer_id", "consumers"), ("device_id", "devices"), ("address_id", "addresses"), ("card_id", "cards")]],
    )


def approx_value_deciles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles 0.1 .. 0.9 of order value in cents from a bounded-size quantile
    sketch (rank error about 1/accuracy of the row count)."""
    qs = [round(i / 10, 1) for i in range(1, 10)]
    vals = current.where(F.col("gov").isNotNull()).agg(
        F.percentile_approx("gov", qs, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("gov_cents"))
    return vals.where(F.col("n") > 0).select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("gov_cents").cast("bigint")
    )


def score_outcome_feedback(labeled: DataFrame) -> DataFrame:
    """Each scored, timed current order with its week and final dispute outcome."""
    scored = labeled.where(F.col("risk_score").isNotNull() & F.col("created_at").isNotNull())
    outcome = (
        F.when(F.col("is_fraudulent_chargeback") == 1, "fraud")
        .when(F.col("received_chargeback") == 1, "dispute_other")
        .otherwise("none")
    )
    return scored.select(
        "delivery_id",
        week_start(F.to_date("created_at")).alias("week_start"),
        "risk_score",
        "received_chargeback",
        "is_fraudulent_chargeback",
        outcome.alias("outcome"),
    )




def _reference_sql() -> dict[str, str]:
    from riskframe.operators.disputes import CHARGEBACK_LABELS_SQL
    from riskframe.operators.features import CONSUMER_AGE_SQL, ORDER_SEQUENCES_SQL
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    base = f"""WITH cur AS ({CURRENT_ORDERS_SQL}), lab AS ({CHARGEBACK_LABELS_SQL}),
l AS (SELECT cur.*, lab.received_chargeback, lab.is_fraudulent_chargeback, lab.chargeback_cost
      FROM cur JOIN lab USING (delivery_id))"""
    rate = ("count(*) AS orders, CAST(sum(is_fraudulent_chargeback) AS BIGINT) AS fraudulent, "
            "sum(is_fraudulent_chargeback) / count(*) AS fraud_rate")
    week = "CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE)"
    return {
        "weekly_chargeback_cost": f"""{base}
SELECT {week} AS week_start, count(*) AS orders, CAST(sum(received_chargeback) AS BIGINT) AS disputed,
       CAST(sum(is_fraudulent_chargeback) AS BIGINT) AS fraudulent,
       CAST(coalesce(sum(chargeback_cost), 0) AS BIGINT) AS cost_cents, CAST(coalesce(sum(gov), 0) AS BIGINT) AS gov_cents,
       CASE WHEN coalesce(sum(gov), 0) <> 0 THEN coalesce(sum(chargeback_cost), 0) / sum(gov) END AS cost_share
FROM l WHERE created_at IS NOT NULL GROUP BY 1""",
        "consumer_risk_profile": f"""{base},
fa AS (SELECT consumer_id, count(*) AS failed_attempts
       FROM (SELECT DISTINCT consumer_id, attempt_id, attempted_at FROM failed_charges WHERE consumer_id IS NOT NULL)
       GROUP BY consumer_id)
SELECT l.consumer_id, count(*) AS orders, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       CAST(coalesce(sum(gov), 0) AS BIGINT) AS gov_cents, CAST(sum(received_chargeback) AS BIGINT) AS disputed,
       CAST(sum(is_fraudulent_chargeback) AS BIGINT) AS fraudulent,
       CAST(coalesce(sum(chargeback_cost), 0) AS BIGINT) AS cost_cents,
       count(DISTINCT device_id) AS devices, count(DISTINCT address_id) AS addresses, count(DISTINCT card_id) AS cards,
       CAST(coalesce(any_value(fa.failed_attempts), 0) AS BIGINT) AS failed_attempts
FROM l LEFT JOIN fa ON fa.consumer_id = l.consumer_id GROUP BY l.consumer_id""",
        "device_sharing": f"""{base}
SELECT device_id, count(DISTINCT consumer_id) AS consumers, {rate}, min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM l WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT consumer_id) >= 2""",
        "new_address_first_order_risk": f"""{base}, sq AS ({ORDER_SEQUENCES_SQL.replace("WITH cur AS", "WITH cur2 AS", 0)})
SELECT CASE WHEN cx_order_num IS NULL THEN 'unknown' WHEN cx_order_num = 1 THEN 'first_order'
            WHEN cx_address_order_num IS NULL THEN 'unknown' WHEN cx_address_order_num = 1 THEN 'new_address'
            ELSE 'known_address' END AS segment, {rate}
FROM l JOIN sq USING (delivery_id) GROUP BY 1""",
        "consumer_age_cohorts": f"""{base}, ag AS ({CONSUMER_AGE_SQL})
SELECT CASE WHEN consumer_age_days IS NULL THEN 'unknown' WHEN consumer_age_days <= 0 THEN '0'
            WHEN consumer_age_days <= 7 THEN '1-7' WHEN consumer_age_days <= 30 THEN '8-30'
            WHEN consumer_age_days <= 90 THEN '31-90' ELSE '91+' END AS band, {rate}
FROM l JOIN ag USING (delivery_id) GROUP BY 1""",
        "score_outcome_feedback": f"""{base}
SELECT delivery_id, {week} AS week_start, risk_score, received_chargeback, is_fraudulent_chargeback,
       CASE WHEN is_fraudulent_chargeback = 1 THEN 'fraud' WHEN received_chargeback = 1 THEN 'dispute_other'
            ELSE 'none' END AS outcome
FROM l WHERE risk_score IS NOT NULL AND created_at IS NOT NULL""",
    }


_REF = _reference_sql()
WEEKLY_CHARGEBACK_COST_SQL = _REF["weekly_chargeback_cost"]
CONSUMER_RISK_PROFILE_SQL = _REF["consumer_risk_profile"]
DEVICE_SHARING_SQL = _REF["device_sharing"]
NEW_ADDRESS_FIRST_ORDER_RISK_SQL = _REF["new_address_first_order_risk"]
CONSUMER_AGE_COHORTS_SQL = _REF["consumer_age_cohorts"]
SCORE_OUTCOME_FEEDBACK_SQL = _REF["score_outcome_feedback"]
