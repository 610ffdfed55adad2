"""Headline, daily and segment fraud metrics over the prepared order table.

All groupings keep the null key. Counts are row counts unless stated, and rates are
ratios of sums, so a rate can exceed 1 when ids repeat. Each metric is one aggregation
with map-side partial aggregation; the grouped results are small (dates, segments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.stats import safe_rate
from riskframe.operators.prepare import ABSENT, PREPARED_ORDER_SHEET_SQL


def overall_kpis(prepared: DataFrame) -> DataFrame:
    """One row of headline figures: distinct deliveries, chargebacks, fraudulent chargebacks,
    both rates over distinct deliveries, total cost in cents, mean order dollars and mean score."""
    agg = prepared.agg(
        F.count_distinct("delivery_id").alias("deliveries"),
        F.coalesce(F.sum("received_chargeback"), F.lit(0)).cast("bigint").alias("chargebacks"),
        F.coalesce(F.sum("fraud_flag"), F.lit(0)).cast("bigint").alias("fraudulent"),
        F.coalesce(F.sum("chargeback_cost"), F.lit(0.0)).alias("total_cb_cost"),
        F.avg("gov_dollars").alias("avg_gov_dollars"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    return agg.select(
        "deliveries",
        "chargebacks",
        "fraudulent",
        safe_rate("chargebacks", "deliveries").alias("chargeback_rate"),
        safe_rate("fraudulent", "deliveries").alias("fraud_rate"),
        "total_cb_cost",
        "avg_gov_dollars",
        "avg_risk_score",
    )


def daily_trends(prepared: DataFrame) -> DataFrame:
    """One row per order date (a null-date row for unparseable times; no gap filling)."""
    agg = prepared.groupBy("date").agg(
        F.count("delivery_id").alias("deliveries"),
        F.sum("received_chargeback").cast("bigint").alias("chargebacks"),
        F.sum("fraud_flag").cast("bigint").alias("fraudulent"),
        F.coalesce(F.sum("chargeback_cost"), F.lit(0.0)).alias("cb_cost"),
        F.avg("risk_score").alias("avg_score"),
        F.avg("gov_dollars").alias("avg_gov"),
    )
    return agg.withColumns(
        {
            "chargeback_rate": safe_rate("chargebacks", "deliveries"),
            "fraud_rate": safe_rate("fraudulent", "deliveries"),
        }
    )


def daily_trends_gap_filled(daily: DataFrame) -> DataFrame:
    """Daily trends on a continuous calendar from the first to the last dated row; days
    without orders have zero counts and rates and null means."""
    dated = daily.where(F.col("date").isNotNull())
    calendar = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    joined = calendar.join(dated, "date", "left")
    observed = F.col("deliveries").isNotNull()
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("deliveries", "chargebacks", "fraudulent")}
    return joined.select(
        "date",
        observed.alias("observed"),
        zero["deliveries"].alias("deliveries"),
        zero["chargebacks"].alias("chargebacks"),
        zero["fraudulent"].alias("fraudulent"),
        F.coalesce("cb_cost", F.lit(0.0)).alias("cb_cost"),
        "avg_score",
        "avg_gov",
        F.coalesce("chargeback_rate", F.lit(0.0)).alias("chargeback_rate"),
        F.coalesce("fraud_rate", F.lit(0.0)).alias("fraud_rate"),
    )


def date_range(prepared: DataFrame) -> DataFrame:
    """First and last order date with a report-header caption."""
    agg = prepared.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    fmt = "MMM dd, yyyy"
    caption = F.when(
        F.col("first_date").isNull(), F.lit("Data range: —")
    ).otherwise(
        F.concat(
            F.lit("Data range: "),
            F.date_format("first_date", fmt),
            F.lit(" – "),
            F.date_format("last_date", fmt),
        )
    )
    return agg.select("first_date", "last_date", caption.alias("caption"))


def rate_by(prepared: DataFrame, *keys: str) -> DataFrame:
    """Fraud rate per key combination over all rows: orders, fraudulent, fraud_rate. Empty
    when the export lacks a key."""
    if any(prepared.schema[k].metadata.get(ABSENT) for k in keys):
        prepared = prepared.where(F.lit(False))
    agg = prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("fraud_flag").cast("bigint").alias("fraudulent"),
    )
    return agg.withColumn("fraud_rate", safe_rate("fraudulent", "orders"))


def rate_by_platform(prepared: DataFrame) -> DataFrame:
    """Fraud rate per platform text exactly as stored (null its own row)."""
    return rate_by(prepared, "platform")


def rate_by_address_count(prepared: DataFrame) -> DataFrame:
    """Fraud rate per lifetime distinct-address count."""
    return rate_by(prepared, "cx_unique_addresses")


def rate_by_failed_charges(prepared: DataFrame) -> DataFrame:
    """Fraud rate per count of failed charges in the day before the order."""
    return rate_by(prepared, "fail_charges_1d")


def rate_by_weekday_hour(prepared: DataFrame) -> DataFrame:
    """Fraud rate per observed (weekday, hour) cell of order time; one all-null cell for
    unparseable times."""
    return rate_by(prepared, "dow", "dow_label", "hour")


def weekday_hour_matrix(prepared: DataFrame) -> DataFrame:
    """The weekday-by-hour fraud-rate matrix, one column per hour, empty cells 0.

    Built as one conditional aggregation per weekday instead of a pivot over the cells, so
    the order table is scanned and partially aggregated once.
    """
    timed = prepared.where(F.col("dow").isNotNull())
    cells = []
    for h in range(24):
        in_hour = F.col("hour") == h
        rate = F.try_divide(
            F.sum(F.when(in_hour, F.col("fraud_flag"))).cast("double"),
            F.count(F.when(in_hour, F.lit(1))).cast("double"),
        )
        cells.append(F.coalesce(rate, F.lit(0.0)).alias(f"h{h:02d}"))
    return timed.groupBy("dow", "dow_label").agg(*cells)


_P = f"WITH prepared AS ({PREPARED_ORDER_SHEET_SQL})"

OVERALL_KPIS_SQL = f"""{_P}
SELECT deliveries, chargebacks, fraudulent,
       CASE WHEN deliveries = 0 THEN 0.0 ELSE chargebacks / deliveries END AS chargeback_rate,
       CASE WHEN deliveries = 0 THEN 0.0 ELSE fraudulent / deliveries END AS fraud_rate,
       total_cb_cost, avg_gov_dollars, avg_risk_score
FROM (SELECT count(DISTINCT delivery_id) AS deliveries,
             CAST(coalesce(sum(received_chargeback), 0) AS BIGINT) AS chargebacks,
             CAST(coalesce(sum(fraud_flag), 0) AS BIGINT) AS fraudulent,
             coalesce(sum(chargeback_cost), 0.0) AS total_cb_cost,
             avg(gov_dollars) AS avg_gov_dollars, avg(risk_score) AS avg_risk_score
      FROM prepared)
"""

DAILY_TRENDS_SQL = f"""{_P}
SELECT date, deliveries, chargebacks, fraudulent, cb_cost, avg_score, avg_gov,
       CASE WHEN deliveries = 0 THEN 0.0 ELSE chargebacks / deliveries END AS chargeback_rate,
       CASE WHEN deliveries = 0 THEN 0.0 ELSE fraudulent / deliveries END AS fraud_rate
FROM (SELECT date, count(delivery_id) AS deliveries,
             CAST(sum(received_chargeback) AS BIGINT) AS chargebacks,
             CAST(sum(fraud_flag) AS BIGINT) AS fraudulent,
             coalesce(sum(chargeback_cost), 0.0) AS cb_cost,
             avg(risk_score) AS avg_score, avg(gov_dollars) AS avg_gov
      FROM prepared GROUP BY date)
"""

DAILY_TRENDS_GAP_FILLED_SQL = f"""{_P},
daily AS ({DAILY_TRENDS_SQL.replace(_P, "", 1)}),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM daily WHERE date IS NOT NULL)
SELECT cal.date, daily.deliveries IS NOT NULL AS observed,
       coalesce(deliveries, 0) AS deliveries, coalesce(chargebacks, 0) AS chargebacks,
       coalesce(fraudulent, 0) AS fraudulent, coalesce(cb_cost, 0.0) AS cb_cost,
       avg_score, avg_gov, coalesce(chargeback_rate, 0.0) AS chargeback_rate,
       coalesce(fraud_rate, 0.0) AS fraud_rate
FROM cal LEFT JOIN daily ON cal.date = daily.date
"""

DATE_RANGE_SQL = f"""{_P}
SELECT min(date) AS first_date, max(date) AS last_date,
       CASE WHEN min(date) IS NULL THEN 'Data range: —'
            ELSE 'Data range: ' || strftime(min(date), '%b %d, %Y') || ' – ' || strftime(max(date), '%b %d, %Y')
       END AS caption
FROM prepared
"""


def _rate_sql(keys: str) -> str:
    return f"""{_P}
SELECT {keys}, count(*) AS orders, CAST(sum(fraud_flag) AS BIGINT) AS fraudulent,
       sum(fraud_flag) / count(*) AS fraud_rate
FROM prepared GROUP BY {keys}
"""


RATE_BY_PLATFORM_SQL = _rate_sql("platform")
RATE_BY_ADDRESS_COUNT_SQL = _rate_sql("cx_unique_addresses")
RATE_BY_FAILED_CHARGES_SQL = _rate_sql("fail_charges_1d")
RATE_BY_WEEKDAY_HOUR_SQL = _rate_sql("dow, dow_label, hour")

WEEKDAY_HOUR_MATRIX_SQL = f"""{_P}
SELECT dow, dow_label, {", ".join(
    f"coalesce(sum(fraud_flag) FILTER (WHERE hour = {h}) / count(*) FILTER (WHERE hour = {h}), 0.0) AS h{h:02d}"
    for h in range(24))}
FROM prepared WHERE dow IS NOT NULL GROUP BY dow, dow_label
"""
