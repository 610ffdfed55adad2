"""The order service log: merging repeats and amendments into current orders, and
reporting how the log carries versions and late arrivals.

The log repeats rows and amends orders, so a delivery has several rows. The current
row is the one ingested last; ties between distinct rows at the same instant are broken
by a fixed ordering of the remaining columns, so the result never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = [
    "delivery_id",
    "created_at",
    "ingested_at",
    "consumer_id",
    "platform",
    "device_id",
    "address_id",
    "card_id",
    "gov",
    "risk_score",
    "user_agent",
]

# Tie-break after ingested_at: the row highest by these columns (nulls lowest) wins.
TIE_BREAK = ["gov", "risk_score", "created_at", "consumer_id", "device_id", "address_id", "card_id", "platform", "user_agent"]


def current_orders(log: DataFrame) -> DataFrame:
    """One row per delivery: its latest version, with ``versions`` = distinct rows seen.

    The log is hash-partitioned once by delivery_id; exact repeats are dropped and the
    latest version chosen inside that partitioning, so the whole merge costs one shuffle.
    Deliveries have few versions, so no key is hot here.
    """
    log = log.select(*LOG_COLUMNS)
    distinct_rows = log.repartition("delivery_id").dropDuplicates()
    order_key = F.struct("ingested_at", *TIE_BREAK)
    payload = F.struct(*[c for c in LOG_COLUMNS if c != "delivery_id"])
    merged = distinct_rows.groupBy("delivery_id").agg(
        F.max_by(payload, order_key).alias("row"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    return merged.select("delivery_id", *[F.col(f"row.{c}").alias(c) for c in LOG_COLUMNS[1:]], "versions")


def latest_orders(log: DataFrame) -> DataFrame:
    """The latest version of each delivery, without ``user_agent`` and ``versions``.

    The long agent text is the last tie-break, so rows that differ in nothing else give the
    same result and the column is never read. Each task reduces its versions before the
    shuffle."""
    return _latest(log, [c for c in TIE_BREAK if c != "user_agent"])


def latest_orders_with_agent(log: DataFrame) -> DataFrame:
    """The latest version of each delivery with its ``user_agent``."""
    return _latest(log, TIE_BREAK)


def _latest(log: DataFrame, tie_break: list[str]) -> DataFrame:
    """The version's ordering holds every column, so each value is shuffled once and not as
    key and value."""
    merged = log.groupBy("delivery_id").agg(F.max(F.struct("ingested_at", *tie_break)).alias("row"))
    return merged.select("delivery_id", *[F.col(f"row.{c}").alias(c) for c in LOG_COLUMNS[1:] if c == "ingested_at" or c in tie_break])


def order_log_version_report(log: DataFrame) -> DataFrame:
    """Deliveries the log carries more than once: rows, distinct rows, exact repeats, first
    and last ingestion time, and distinct non-null order values."""
    log = log.select(*LOG_COLUMNS)
    per_row = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    agg = per_row.groupBy("delivery_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct("gov").alias("gov_values"),
    )
    return agg.where(F.col("row_count") >= 2).select(
        "delivery_id",
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        "first_ingested_at",
        "last_ingested_at",
        F.col("gov_values").cast("bigint"),
    )


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Per order date: log rows, rows arriving over an hour and over a day late, the
    greatest delay in hours and rows ingested before their order time."""
    timed = log.where(F.col("created_at").isNotNull())
    # Both are wall-clock times, so their difference must not pass through a time zone.
    delay = F.timestamp_diff("MICROSECOND", "created_at", "ingested_at")
    return (
        timed.select(F.to_date("created_at").alias("date"), delay.alias("delay_us"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("delay_us") > 3_600_000_000, F.lit(1))).alias("late_1h"),
            F.count(F.when(F.col("delay_us") > 86_400_000_000, F.lit(1))).alias("late_1d"),
            (F.max("delay_us") / 3_600_000_000.0).alias("max_delay_hours"),
            F.count(F.when(F.col("delay_us") < 0, F.lit(1))).alias("negative_delay"),
        )
    )


_COLS = ", ".join(LOG_COLUMNS[1:])

CURRENT_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(LOG_COLUMNS)} FROM order_log),
r AS (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY ingested_at DESC NULLS LAST,
        {", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK)}) AS rn,
        CAST(count(*) OVER (PARTITION BY delivery_id) AS INTEGER) AS versions FROM d)
SELECT delivery_id, {_COLS}, versions FROM r WHERE rn = 1
"""

ORDER_LOG_VERSION_REPORT_SQL = f"""
WITH r AS (SELECT {", ".join(LOG_COLUMNS)}, count(*) AS copies FROM order_log GROUP BY ALL)
SELECT delivery_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at, count(DISTINCT gov) AS gov_values
FROM r GROUP BY delivery_id HAVING sum(copies) >= 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH t AS (SELECT CAST(created_at AS DATE) AS date,
                  epoch_us(ingested_at) - epoch_us(created_at) AS d FROM order_log WHERE created_at IS NOT NULL)
SELECT date, count(*) AS row_count, count(*) FILTER (WHERE d > 3600000000) AS late_1h,
       count(*) FILTER (WHERE d > 86400000000) AS late_1d, max(d) / 3600000000.0 AS max_delay_hours,
       count(*) FILTER (WHERE d < 0) AS negative_delay
FROM t GROUP BY date
"""
