"""Dispute states maintained from the stream of dispute status changes.

Every micro-batch looks up the stored status rows of the disputes it touches, recomputes
their state from all of these and the new rows, and stores both. Other disputes are neither
read whole nor written. A replayed batch rewrites exactly the versions it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.disputes import DISPUTE_COLUMNS, dispute_states
from riskframe.sources.changes import current_rows, rows_of_keys, store_changes
from riskframe.streaming.common import file_stream, run_to_end

DISPUTES_SCHEMA = (
    "dispute_id bigint, delivery_id bigint, reason string, amount bigint, fee bigint, "
    "opened_at timestamp_ntz, updated_at timestamp_ntz, status string"
)
KEYS = ["dispute_id"]


def _apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    rows = batch.select(*DISPUTE_COLUMNS)
    stored = rows_of_keys(rows, f"{root}/rows", KEYS, below=batch_id)
    if stored is not None:
        rows = rows.unionByName(stored)
    rows = rows.dropDuplicates().persist()
    store_changes(rows, f"{root}/rows", KEYS, batch_id)
    store_changes(dispute_states(rows), f"{root}/states", KEYS, batch_id)
    rows.unpersist()


def run_dispute_states(spark: SparkSession, source: str, work_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Processes the available dispute files (resuming from the checkpoint) and returns the
    current dispute states."""
    stream = file_stream(spark, source, DISPUTES_SCHEMA, files_per_batch)
    q = (
        stream.writeStream.option("checkpointLocation", f"{work_root}/_checkpoints/disputes")
        .foreachBatch(lambda b, i: _apply_batch(b, i, work_root))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return current_rows(spark, f"{work_root}/states", KEYS)
