"""Shared steps on whole document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes rows to the shared scratch folder and reads them back, so that later steps
    start from files every executor can reach instead of computing the rows again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A 64-bit key over all columns of a row; only repeated rows share it."""
    return F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns])


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct, `row`, beside its `row_key`. Steps can so add columns of their
    own without touching those of the table, whatever their names."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), row_key(docs).alias("row_key"))


def one_row_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `docs` whose row_key is in `keys`, repeated rows once.

    Repeated rows collapse before the shuffle, so no key gathers many rows in a task."""
    distinct = whole_rows(docs).dropDuplicates(["row_key"])
    return distinct.join(keys.select("row_key"), "row_key", "left_semi").select("row.*")


def in_file_order(stored_docs: DataFrame) -> DataFrame:
    """doc_id, text and place of a table read from Parquet: the row's number, from 0, in the order
    in which the rows were written."""
    file = F.col("_metadata.file_name")
    rows = stored_docs.select("doc_id", "text", file.alias("file"), F.col("_metadata.row_index").alias("row_index"))
    task = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    earlier = W.orderBy(task, "file").rowsBetween(W.unboundedPreceding, -1)
    sizes = stored_docs.groupBy(file.alias("file")).count()  # one row per file
    starts = sizes.select("file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "file").select("doc_id", "text", (F.col("start") + F.col("row_index")).alias("place"))


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of `df` with more columns, written as in a table definition."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)
