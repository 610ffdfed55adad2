"""Stream sources and micro-batch upserts shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources.changes import store_changes
from riskframe.sources.versioned import committed_version, read_version, write_version


def file_stream(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Streams Parquet files from a folder, or from a glob of files inside one folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if any(ch in path for ch in "*?[") or path.endswith(".parquet"):
        reader = reader.option("basePath", os.path.dirname(path.rstrip("/")))
        if not any(ch in path for ch in "*?["):
            # a glob for exactly this name, as file streams take folders and globs only
            path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def upsert_batch(batch: DataFrame, batch_id: int, root: str, keys: list[str], replaced: DataFrame | None = None) -> None:
    """Replaces the rows of ``keys`` found in ``batch`` in the table at ``root``, storing only
    these rows, as version ``batch_id`` (so a replay of the same batch rewrites the same
    version). ``replaced`` may name more keys than ``batch`` has rows for; their old rows go.
    Read the table with ``riskframe.sources.changes.current_rows``."""
    batch = batch.persist()
    store_changes(batch, root, keys, batch_id, replaced)
    batch.unpersist()


def add_batch(batch: DataFrame, batch_id: int, root: str, keys: list[str], measures: list[str]) -> None:
    """Adds the measure deltas of ``batch`` to the table at ``root`` (rows summing to zero
    on every measure are dropped), as version ``batch_id``."""
    spark = batch.sparkSession
    deltas = batch.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    prev_v = committed_version(spark, root, below=batch_id)
    if prev_v is not None:
        prev = read_version(spark, root, prev_v)
        deltas = prev.unionByName(deltas).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    nonzero = F.lit(False)
    for m in measures:
        nonzero = nonzero | (F.col(m) != 0)
    write_version(deltas.where(nonzero), root, batch_id)


def run_to_end(query) -> None:
    """Waits for an available-now query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
