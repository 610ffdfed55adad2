"""Card-testing bursts kept up to date from the failed-charge stream.

Every attempt is kept, in a folder per micro-batch. Each batch then works out anew the
sessions of the cards it touches and replaces their bursts, so an attempt counts however
late it arrives and in whatever order the files come. A batch that runs again after a stop
rewrites its own folder and its own version of the bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.bursts import card_testing_bursts
from riskframe.sources.changes import current_rows
from riskframe.streaming.common import file_stream, run_to_end, upsert_batch
from riskframe.streaming.failed_charges import FAILED_CHARGES_SCHEMA


def _process_batch(batch: DataFrame, batch_id: int, work_root: str) -> None:
    attempts = f"{work_root}/attempts"
    batch.write.mode("overwrite").parquet(f"{attempts}/batch={batch_id}")
    kept = batch.sparkSession.read.schema(f"{FAILED_CHARGES_SCHEMA}, batch bigint").parquet(attempts)
    cards = kept.where(F.col("batch") == batch_id).select("card_id").distinct()
    touched = kept.where(F.col("batch") <= batch_id).join(cards, "card_id", "left_semi")
    upsert_batch(card_testing_bursts(touched), batch_id, f"{work_root}/bursts", ["card_id"])


def run_card_bursts_stream(
    spark: SparkSession, source: str, work_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes the charge files that have arrived since the last run with the same
    ``work_root`` and returns all bursts so far."""
    rows = file_stream(spark, source, FAILED_CHARGES_SCHEMA, files_per_batch).where(F.col("card_id").isNotNull())
    q = (
        rows.writeStream.option("checkpointLocation", f"{work_root}/_checkpoints/bursts")
        .foreachBatch(lambda b, i: _process_batch(b, i, work_root))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return card_bursts(spark, work_root)


def card_bursts(spark: SparkSession, work_root: str) -> DataFrame:
    """The stored bursts; none before the first batch."""
    stored = current_rows(spark, f"{work_root}/bursts", ["card_id"])
    if stored is not None:
        return stored
    return card_testing_bursts(spark.createDataFrame([], FAILED_CHARGES_SCHEMA))
