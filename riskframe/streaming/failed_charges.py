"""Hourly failed-charge counts per decline code, maintained from the charge stream.

Every (attempt, time) is counted once per hour and code, however late it arrives: the
exact de-duplication state lives in the checkpointed state store, and the running counts
are upserted into a versioned table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import trim_text
from riskframe.sources.changes import current_rows
from riskframe.streaming.common import file_stream, run_to_end, upsert_batch

FAILED_CHARGES_SCHEMA = (
    "attempt_id bigint, consumer_id bigint, card_id bigint, attempted_at timestamp_ntz, "
    "decline_code string, amount bigint"
)
KEYS = ["hour_start", "code"]


def _normalized(stream: DataFrame) -> DataFrame:
    return stream.select(
        # date_trunc would pass through the session's time zone
        (F.to_date("attempted_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("attempted_at"))).alias("hour_start"),
        F.coalesce(F.lower(trim_text("decline_code")), F.lit("unknown")).alias("code"),
        "attempt_id",
        "attempted_at",
        "card_id",
    )


def run_hourly_decline_counts(
    spark: SparkSession, source: str, work_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes every charge file available under ``source`` (resuming from the
    checkpoints under ``work_root``) and returns the hourly counts table."""
    rows = _normalized(file_stream(spark, source, FAILED_CHARGES_SCHEMA, files_per_batch))
    attempts = (
        rows.dropDuplicates(["hour_start", "code", "attempt_id", "attempted_at"])
        .groupBy("hour_start", "code")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    cards = (
        rows.where(F.col("card_id").isNotNull())
        .dropDuplicates(["hour_start", "code", "card_id"])
        .groupBy("hour_start", "code")
        .agg(F.count(F.lit(1)).alias("cards"))
    )
    queries = []
    for name, df in (("attempts", attempts), ("cards", cards)):
        root = f"{work_root}/{name}"
        q = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{work_root}/_checkpoints/{name}")
            .foreachBatch(lambda b, i, root=root: upsert_batch(b, i, root, KEYS))
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        run_to_end(q)
    return hourly_decline_counts(spark, work_root)


def hourly_decline_counts(spark: SparkSession, work_root: str) -> DataFrame:
    """The published hourly counts: hour_start, code, attempts, cards."""
    attempts = current_rows(spark, f"{work_root}/attempts", KEYS)
    cards = current_rows(spark, f"{work_root}/cards", KEYS)
    if attempts is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, code string, attempts bigint, cards bigint")
    if cards is None:
        return attempts.withColumn("cards", F.lit(0).cast("bigint"))
    return attempts.join(cards, KEYS, "left").select(
        "hour_start", "code", "attempts", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")
    )


HOURLY_DECLINE_COUNTS_SQL = r"""
WITH r AS (SELECT CAST(date_trunc('hour', attempted_at) AS TIMESTAMP) AS hour_start,
                  coalesce(lower(regexp_replace(decline_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'unknown') AS code,
                  attempt_id, attempted_at, card_id FROM failed_charges)
SELECT hour_start, code, count(DISTINCT (attempt_id, attempted_at)) AS attempts, count(DISTINCT card_id) AS cards
FROM r GROUP BY hour_start, code
"""
