"""Daily order volume, value and risk-score figures maintained from the order log stream.

Amended versions replace earlier ones. Each micro-batch stores the latest version it brings
of every delivery in a folder of its own, looks up what earlier batches stored of these
deliveries, and takes the old version's figures off its day and adds those of the new one. The
daily table is therefore updated in place, and no row is dropped for lateness. A batch that
runs again after a stop rewrites its own folder and its own version of the daily table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.order_log import TIE_BREAK
from riskframe.sources.versioned import read_version
from riskframe.streaming.common import add_batch, file_stream, run_to_end

ORDER_LOG_SCHEMA = (
    "delivery_id bigint, created_at timestamp_ntz, ingested_at timestamp_ntz, consumer_id bigint, "
    "platform string, device_id bigint, address_id bigint, card_id bigint, gov bigint, "
    "risk_score double, user_agent string"
)
# What decides between versions, in this order; the agent text would come last and has no figures.
VERSION_FIELDS = ["ingested_at", *[c for c in TIE_BREAK if c != "user_agent"]]
MEASURES = ["orders", "gov_cents", "score_sum", "score_n", "late_orders"]


def _figures(version: str, first_seen: str, sign: int) -> Column:
    """What a delivery's version adds to its day, or takes off it with ``sign`` -1."""
    created, score = F.col(f"{version}.created_at"), F.col(f"{version}.risk_score")
    late = F.col(first_seen) > created + F.make_dt_interval(hours=F.lit(1))
    return F.struct(
        F.to_date(created).alias("date"),
        F.lit(sign).cast("bigint").alias("orders"),
        (sign * F.coalesce(F.col(f"{version}.gov"), F.lit(0))).alias("gov_cents"),
        # Exact decimals, so a replaced version's score cancels without rounding drift.
        (sign * F.coalesce(score, F.lit(0.0))).cast("decimal(38,12)").alias("score_sum"),
        (sign * score.isNotNull().cast("bigint")).alias("score_n"),
        (sign * late.cast("bigint")).alias("late_orders"),
    )


def _process_batch(batch: DataFrame, batch_id: int, work_root: str) -> None:
    path = f"{work_root}/versions"
    brought = batch.groupBy("delivery_id").agg(
        F.max(F.struct(*VERSION_FIELDS)).alias("version"), F.min("ingested_at").alias("first_seen")
    )
    brought.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    schema = f"{brought.schema.toDDL()}, batch bigint"
    stored = batch.sparkSession.read.schema(schema).parquet(path).where(F.col("batch") <= batch_id)
    touched = stored.where(F.col("batch") == batch_id).select("delivery_id")
    earlier = F.col("batch") < batch_id
    versions = stored.join(touched, "delivery_id", "left_semi").groupBy("delivery_id").agg(
        F.max(F.when(earlier, F.col("version"))).alias("old"), F.min(F.when(earlier, F.col("first_seen"))).alias("old_seen"),
        F.max("version").alias("new"), F.min("first_seen").alias("new_seen"),
    )
    deltas = versions.select(F.inline(F.array(_figures("old", "old_seen", -1), _figures("new", "new_seen", 1))))
    add_batch(deltas.where(F.col("date").isNotNull()), batch_id, f"{work_root}/daily", ["date"], MEASURES)


def run_daily_order_trends(
    spark: SparkSession, source: str, work_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes every order-log file available under ``source`` (resuming from the
    checkpoints under ``work_root``) and returns the daily figures."""
    q = (
        file_stream(spark, source, ORDER_LOG_SCHEMA, files_per_batch)
        .select("delivery_id", *VERSION_FIELDS)
        .writeStream.option("checkpointLocation", f"{work_root}/_checkpoints/daily")
        .foreachBatch(lambda b, i: _process_batch(b, i, work_root))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return daily_order_trends(spark, work_root)


def daily_order_trends(spark: SparkSession, work_root: str) -> DataFrame:
    """The published daily figures: date, orders, gov_cents, avg_risk_score, late_orders."""
    daily = read_version(spark, f"{work_root}/daily")
    if daily is None:
        return spark.createDataFrame([], "date date, orders bigint, gov_cents bigint, avg_risk_score double, late_orders bigint")
    return daily.where(F.col("orders") > 0).select(
        "date",
        F.col("orders").cast("bigint"),
        F.col("gov_cents").cast("bigint"),
        F.when(F.col("score_n") > 0, F.col("score_sum").cast("double") / F.col("score_n")).alias("avg_risk_score"),
        F.col("late_orders").cast("bigint"),
    )


def _reference_sql() -> str:
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    return f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
fs AS (SELECT delivery_id, min(ingested_at) AS first_seen FROM order_log GROUP BY delivery_id)
SELECT CAST(created_at AS DATE) AS date, count(*) AS orders, CAST(coalesce(sum(gov), 0) AS BIGINT) AS gov_cents,
       avg(risk_score) AS avg_risk_score,
       count(*) FILTER (WHERE fs.first_seen > cur.created_at + INTERVAL 1 HOUR) AS late_orders
FROM cur JOIN fs USING (delivery_id) WHERE created_at IS NOT NULL GROUP BY 1
"""


DAILY_ORDER_TRENDS_SQL = _reference_sql()
