"""Fraud by kind of client software, told from the agent text of orders.

Versions, word order, repeated words, case and spacing differ between installations of one
client, so they are taken out of the text. What is left, its signature, separates browsers
and apps from scripted clients and emulators that report a common platform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.stats import safe_rate
from riskframe.functions.text import WHITE_SPACE


def client_signature(agent: Column) -> Column:
    """The distinct words of an agent text in text order, lower-cased, every number as 0; null
    for null and empty without words."""
    words = F.split(F.regexp_replace(F.lower(agent), "[0-9]+", "0"), f"[{WHITE_SPACE}]+")
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: w != ""))), " ")


def client_signature_risk(labeled: DataFrame) -> DataFrame:
    """Per signature: orders, distinct consumers and devices, fraudulent orders, their share,
    and when it was first seen. ``labeled`` holds labelled orders with their user_agent.

    Signatures can be several KB long, so orders are grouped by a digest of theirs."""
    signed = labeled.withColumn("signature", client_signature(F.col("user_agent")))
    risk = signed.groupBy(F.sha2("signature", 256).alias("digest")).agg(
        F.max("signature").alias("signature"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("consumer_id").alias("consumers"),
        F.count_distinct("device_id").alias("devices"),
        F.sum("is_fraudulent_chargeback").cast("bigint").alias("fraudulent"),
        F.min("created_at").alias("first_seen"),
    )
    return risk.select(
        "signature", "orders", "consumers", "devices", "fraudulent", safe_rate("fraudulent", "orders").alias("fraud_rate"),
        "first_seen",
    )


def _reference_sql() -> str:
    from riskframe.operators.disputes import CHARGEBACK_LABELS_SQL
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    return f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), lab AS ({CHARGEBACK_LABELS_SQL}),
word AS (SELECT DISTINCT delivery_id, unnest(regexp_split_to_array(
             regexp_replace(lower(user_agent), '[0-9]+', '0', 'g'), '[{WHITE_SPACE}]+')) AS w FROM cur),
signed AS (SELECT delivery_id, string_agg(w, ' ' ORDER BY w) AS signature FROM word WHERE w <> '' GROUP BY delivery_id)
SELECT CASE WHEN user_agent IS NOT NULL THEN coalesce(signature, '') END AS signature, count(*) AS orders,
       count(DISTINCT consumer_id) AS consumers, count(DISTINCT device_id) AS devices,
       CAST(sum(is_fraudulent_chargeback) AS BIGINT) AS fraudulent,
       sum(is_fraudulent_chargeback) / count(*) AS fraud_rate, min(created_at) AS first_seen
FROM cur JOIN lab USING (delivery_id) LEFT JOIN signed USING (delivery_id) GROUP BY 1
"""


CLIENT_SIGNATURE_RISK_SQL = _reference_sql()
