"""Alerts on orders that follow declines, kept up to date from two streams.

Orders and declines arrive in any order and however late, and an amended order replaces its
earlier version. So both sides are kept, in a folder per micro-batch split by day. A batch
finds the orders it touches: those it brings, and stored ones that its declines precede. Their
alerts are worked out anew and replaced; all others stay. Only the days that can
hold partners are read. A batch that runs again after a stop rewrites its own folders and its
own version of the alert table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.decline_alerts import DECLINE_COLUMNS, card_declines, decline_alerts, orders_after_declines
from riskframe.sources.changes import current_rows
from riskframe.streaming.common import file_stream, run_to_end, upsert_batch
from riskframe.streaming.failed_charges import FAILED_CHARGES_SCHEMA
from riskframe.streaming.order_stream import ORDER_LOG_SCHEMA, VERSION_FIELDS


def _keep(rows: DataFrame, time: str, path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Stores a batch's rows by day; returns them and the rows of all batches so far."""
    by_day = rows.withColumn("day", F.to_date(time)).hint("rebalance", F.col("day"))
    by_day.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
    schema = f"{rows.schema.toDDL()}, batch bigint, day date"
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    return stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") <= batch_id)


def _near_days(rows: DataFrame, days: int):
    """Condition on `day`: the days of some rows, and the days before (-1) or after (1) them."""
    found = [r.day for r in rows.select("day").distinct().collect() if r.day is not None]  # at most one row per calendar day
    return F.col("day").isin(sorted({d for own in found for d in (own, own + timedelta(days=days))}))


def _process_batch(batch: DataFrame, batch_id: int, work_root: str) -> None:
    batch = batch.persist()
    brought = batch.where("order.delivery_id IS NOT NULL").select("order.*")
    # The greatest version of a delivery is its current one; `day` stays outside the comparison.
    versions = brought.groupBy("delivery_id").agg(F.max(F.struct(*VERSION_FIELDS)).alias("version"))
    versions = versions.withColumn("created_at", F.col("version.created_at"))
    new_orders, orders = _keep(versions, "created_at", f"{work_root}/orders", batch_id)
    declines = card_declines(batch.where("order.delivery_id IS NULL").select("decline.*"))
    new_declines, declines = _keep(declines, "attempted_at", f"{work_root}/declines", batch_id)
    batch.unpersist()

    flat = orders.where(_near_days(new_declines, 1)).select("delivery_id", "version.*")
    preceded = orders_after_declines(flat, new_declines).select("delivery_id")
    touched = new_orders.select("delivery_id").unionByName(preceded).distinct().persist()
    current = orders.join(touched, "delivery_id", "left_semi").groupBy("delivery_id").agg(F.max("version").alias("version"))
    current = current.select("delivery_id", "version.*").withColumn("day", F.to_date("created_at")).persist()
    alerts = decline_alerts(current, declines.where(_near_days(current, -1)).select(*DECLINE_COLUMNS).dropDuplicates())
    upsert_batch(alerts, batch_id, f"{work_root}/alerts", ["delivery_id"], replaced=touched)
    current.unpersist()
    touched.unpersist()


def run_decline_alerts(
    spark: SparkSession, order_source: str, decline_source: str, work_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes the order-log and failed-charge files that have arrived since the last run
    with the same ``work_root`` and returns all alerts so far."""
    orders = file_stream(spark, order_source, ORDER_LOG_SCHEMA, files_per_batch)
    declines = file_stream(spark, decline_source, FAILED_CHARGES_SCHEMA, files_per_batch)
    order = F.struct("delivery_id", *VERSION_FIELDS).alias("order")
    decline = F.struct(*DECLINE_COLUMNS).alias("decline")
    both = orders.select(order).unionByName(declines.select(decline), allowMissingColumns=True)
    q = (
        both.writeStream.option("checkpointLocation", f"{work_root}/_checkpoints/alerts")
        .foreachBatch(lambda b, i: _process_batch(b, i, work_root))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return current_alerts(spark, work_root)


def current_alerts(spark: SparkSession, work_root: str) -> DataFrame:
    """The stored alerts; none before the first batch."""
    stored = current_rows(spark, f"{work_root}/alerts", ["delivery_id"])
    if stored is None:
        none = spark.createDataFrame([], ORDER_LOG_SCHEMA)
        stored = decline_alerts(none, card_declines(spark.createDataFrame([], FAILED_CHARGES_SCHEMA)))
    return stored.select("delivery_id", "consumer_id", "card_id", "created_at", "declines", "declined_cards", "last_declined_at")
