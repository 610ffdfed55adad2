"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table of a table folder as Parquet (filters and projections push down)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
