"""Disputes (chargebacks): folding status changes into current dispute states, mapping
issuer reasons to the fraud label, and attaching outcomes and costs to orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import normalize_reason, reason_is_fraud

DISPUTE_COLUMNS = ["dispute_id", "delivery_id", "reason", "amount", "fee", "opened_at", "updated_at", "status"]

# Status precedence when two changes share an update time: later in this list wins.
STATUS_ORDER = ["needs_response", "under_review", "won", "lost"]


def _status_rank():
    rank = F.lit(-1)
    for i, s in enumerate(STATUS_ORDER):
        rank = F.when(F.col("status") == s, F.lit(i)).otherwise(rank)
    return rank


def dispute_states(disputes: DataFrame) -> DataFrame:
    """One row per dispute: its latest status change (ties: lost > won > under_review >
    needs_response, then highest amount, fee, opened_at, delivery_id, reason), with the
    normalized reason, the fraud label and the number of distinct status rows."""
    d = disputes.select(*DISPUTE_COLUMNS)
    distinct_rows = d.repartition("dispute_id").dropDuplicates()
    key = F.struct("updated_at", _status_rank(), "amount", "fee", "opened_at", "delivery_id", "reason")
    payload = F.struct(*DISPUTE_COLUMNS[1:])
    agg = distinct_rows.groupBy("dispute_id").agg(
        F.max_by(payload, key).alias("row"), F.count(F.lit(1)).cast("int").alias("status_changes")
    )
    flat = agg.select("dispute_id", *[F.col(f"row.{c}").alias(c) for c in DISPUTE_COLUMNS[1:]], "status_changes")
    norm = normalize_reason("reason")
    return flat.select(
        "dispute_id",
        "delivery_id",
        "reason",
        norm.alias("reason_norm"),
        reason_is_fraud(norm).alias("is_fraud"),
        "amount",
        "fee",
        "opened_at",
        "updated_at",
        "status",
        "status_changes",
    )


def reason_fraud_map(disputes: DataFrame) -> DataFrame:
    """Every issuer reason text seen, its normalized form and fraud label, with distinct
    disputes and rows carrying it."""
    agg = disputes.groupBy("reason").agg(
        F.count_distinct("dispute_id").alias("disputes"), F.count(F.lit(1)).alias("row_count")
    )
    norm = normalize_reason("reason")
    return agg.select("reason", norm.alias("reason_norm"), reason_is_fraud(norm).alias("is_fraud"), "disputes", "row_count")


def dispute_outcomes_by_reason(states: DataFrame) -> DataFrame:
    """Per normalized reason: disputes, open, won, lost, win rate and disputed amount."""
    s = F.col("status")
    agg = states.groupBy("reason_norm").agg(
        F.max("is_fraud").alias("is_fraud"),
        F.count(F.lit(1)).alias("disputes"),
        F.count(F.when(s.isin("needs_response", "under_review"), F.lit(1))).alias("open_disputes"),
        F.count(F.when(s == "won", F.lit(1))).alias("won"),
        F.count(F.when(s == "lost", F.lit(1))).alias("lost"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("disputed_amount"),
    )
    win_rate = F.try_divide(F.col("won").cast("double"), (F.col("won") + F.col("lost")).cast("double"))
    return agg.select(
        "reason_norm", F.col("is_fraud").cast("int"), "disputes", "open_disputes", "won", "lost",
        win_rate.alias("win_rate"), "disputed_amount",
    )


def with_chargeback_labels(current: DataFrame, states: DataFrame) -> DataFrame:
    """Current orders with received_chargeback, is_fraudulent_chargeback, chargeback_cost
    and disputes attached.

    Disputes are reduced to one row per delivery before meeting the orders, so the join is
    one-to-one. Cost: won disputes cost 0; others cost amount + fee, a missing amount
    standing in for the order value; null without disputes or when neither is known.
    """
    won = F.col("status") == "won"
    per_delivery = states.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("_disputes"),
        F.max("is_fraud").alias("_any_fraud"),
        F.sum(F.when(won, F.lit(0)).when(F.col("amount").isNotNull(), F.col("amount") + F.col("fee"))).alias("_known_cost"),
        F.sum(F.when(~won & F.col("amount").isNull(), F.col("fee"))).alias("_gov_fees"),
        F.count(F.when(~won & F.col("amount").isNull(), F.lit(1))).alias("_gov_disputes"),
    )
    joined = current.join(per_delivery, "delivery_id", "left")
    has = F.col("_disputes").isNotNull()
    cost = F.when(~has, F.lit(None)).when(
        F.col("_gov_disputes") > 0,
        F.coalesce(F.col("_known_cost"), F.lit(0)) + F.col("_gov_fees") + F.col("gov") * F.col("_gov_disputes"),
    ).otherwise(F.col("_known_cost"))
    labels = {
        "received_chargeback": F.when(has, 1).otherwise(0).cast("int"),
        "is_fraudulent_chargeback": F.coalesce(F.col("_any_fraud"), F.lit(0)).cast("int"),
        "chargeback_cost": cost.cast("bigint"),
        "disputes": F.coalesce(F.col("_disputes"), F.lit(0)).cast("int"),
    }
    return joined.select(*current.columns, *[c.alias(n) for n, c in labels.items()])


def chargeback_labels(current: DataFrame, states: DataFrame) -> DataFrame:
    """Per current order: disputed or not, fraud label, chargeback cost and dispute count."""
    return with_chargeback_labels(current.select("delivery_id", "gov"), states).drop("gov")


def chargeback_lag_profile(current: DataFrame, states: DataFrame) -> DataFrame:
    """Days from order to dispute opening, per reason group (fraud, other, unknown)."""
    j = states.join(current.select("delivery_id", "created_at"), "delivery_id").where(F.col("created_at").isNotNull())
    lag = F.datediff(F.to_date("opened_at"), F.to_date("created_at"))
    group = F.when(F.col("is_fraud") == 1, "fraud").when(F.col("reason").isNull(), "unknown").otherwise("other")
    t = j.select(group.alias("reason_group"), lag.alias("lag_days"))
    return t.groupBy("reason_group").agg(
        F.count(F.lit(1)).alias("disputes"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.percentile(F.col("lag_days").cast("double"), 0.5).alias("p50_lag_days"),
        F.percentile(F.col("lag_days").cast("double"), 0.9).alias("p90_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        (F.count(F.when(F.col("lag_days") <= 30, F.lit(1))) / F.count(F.lit(1))).alias("within_30d_share"),
    )


_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NORM_SQL = f"lower(regexp_replace(reason, '^{_WS}+|{_WS}+$', '', 'g'))"

DISPUTE_STATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM disputes),
r AS (SELECT *, row_number() OVER (PARTITION BY dispute_id ORDER BY updated_at DESC,
        CASE status WHEN 'lost' THEN 3 WHEN 'won' THEN 2 WHEN 'under_review' THEN 1
                    WHEN 'needs_response' THEN 0 ELSE -1 END DESC,
        amount DESC NULLS LAST, fee DESC NULLS LAST, opened_at DESC NULLS LAST,
        delivery_id DESC NULLS LAST, reason DESC NULLS LAST) AS rn,
        CAST(count(*) OVER (PARTITION BY dispute_id) AS INTEGER) AS status_changes FROM d)
SELECT dispute_id, delivery_id, reason, {_NORM_SQL} AS reason_norm,
       CASE WHEN {_NORM_SQL} IN ('fraudulent', 'unrecognized', 'general') THEN 1 ELSE 0 END AS is_fraud,
       amount, fee, opened_at, updated_at, status, status_changes
FROM r WHERE rn = 1
"""

REASON_FRAUD_MAP_SQL = f"""
SELECT reason, {_NORM_SQL} AS reason_norm,
       CASE WHEN {_NORM_SQL} IN ('fraudulent', 'unrecognized', 'general') THEN 1 ELSE 0 END AS is_fraud,
       count(DISTINCT dispute_id) AS disputes, count(*) AS row_count
FROM disputes GROUP BY reason
"""

DISPUTE_OUTCOMES_BY_REASON_SQL = f"""
WITH s AS ({DISPUTE_STATES_SQL})
SELECT reason_norm, CAST(max(is_fraud) AS INTEGER) AS is_fraud, count(*) AS disputes,
       count(*) FILTER (WHERE status IN ('needs_response', 'under_review')) AS open_disputes,
       count(*) FILTER (WHERE status = 'won') AS won, count(*) FILTER (WHERE status = 'lost') AS lost,
       CASE WHEN count(*) FILTER (WHERE status IN ('won', 'lost')) > 0
            THEN count(*) FILTER (WHERE status = 'won') / count(*) FILTER (WHERE status IN ('won', 'lost')) END AS win_rate,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS disputed_amount
FROM s GROUP BY reason_norm
"""


def _labels_sql() -> str:
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    return f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), s AS ({DISPUTE_STATES_SQL}),
j AS (SELECT cur.delivery_id, cur.gov, s.* EXCLUDE (delivery_id) FROM cur JOIN s ON s.delivery_id = cur.delivery_id),
per AS (SELECT delivery_id, count(*) AS disputes, max(is_fraud) AS any_fraud,
               sum(CASE WHEN status = 'won' THEN 0 ELSE coalesce(amount, gov) + fee END) AS cost,
               count(*) FILTER (WHERE status <> 'won' AND amount IS NULL AND gov IS NULL) AS unknown_cost
        FROM j GROUP BY delivery_id)
SELECT cur.delivery_id, CASE WHEN per.disputes IS NULL THEN 0 ELSE 1 END AS received_chargeback,
       CAST(coalesce(per.any_fraud, 0) AS INTEGER) AS is_fraudulent_chargeback,
       CAST(CASE WHEN per.disputes IS NULL OR per.unknown_cost > 0 THEN NULL ELSE per.cost END AS BIGINT) AS chargeback_cost,
       CAST(coalesce(per.disputes, 0) AS INTEGER) AS disputes
FROM cur LEFT JOIN per ON per.delivery_id = cur.delivery_id
"""


def _lag_sql() -> str:
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    return f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), s AS ({DISPUTE_STATES_SQL}),
t AS (SELECT CASE WHEN is_fraud = 1 THEN 'fraud' WHEN reason IS NULL THEN 'unknown' ELSE 'other' END AS reason_group,
             date_diff('day', CAST(cur.created_at AS DATE), CAST(s.opened_at AS DATE)) AS lag_days
      FROM s JOIN cur ON cur.delivery_id = s.delivery_id WHERE cur.created_at IS NOT NULL)
SELECT reason_group, count(*) AS disputes, avg(lag_days) AS avg_lag_days,
       quantile_cont(lag_days, 0.5) AS p50_lag_days, quantile_cont(lag_days, 0.9) AS p90_lag_days,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days <= 30) / count(*) AS within_30d_share
FROM t GROUP BY reason_group
"""


CHARGEBACK_LABELS_SQL = _labels_sql()
CHARGEBACK_LAG_PROFILE_SQL = _lag_sql()
