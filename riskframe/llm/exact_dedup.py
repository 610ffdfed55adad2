"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest, so new digests find the known
ones by a sort-merge anti-join that shuffles only the new side. Digests that are not yet
there are appended, with the name of their load. A load that is run again after a stop thus
tells its own texts from earlier ones: it adds nothing twice and keeps the same documents as
an uninterrupted one. The whole path consists of DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.rows import one_row_each, row_key, stored
from riskframe.operators.joins import skewed_lookup
from riskframe.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A first load runs in this many slices of ascending ids; a stop loses one slice at most.
LOAD_SLICES = 2


def text_digests(docs: DataFrame, *more) -> DataFrame:
    """doc_id, text_sha256 and `more` columns. Runs of ASCII white space count as one
    space; a null text counts as an empty one."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    return docs.select("doc_id", F.sha2(plain, 256).alias("text_sha256"), *more)


class DigestIndex:
    """A bucketed table (text_sha256, keep_id, load) of every text seen so far."""

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        """`path` holds the files, on storage all executors share. A table of that name is
        used as it is. A new one gets `buckets` buckets, by default the session's number of
        shuffle partitions, so that a shuffle by digest already has the index's layout."""
        self.spark, self.table, self.path = spark, table, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame, load: str) -> None:
        """Appends texts that the index lacks, each with its smallest doc_id (null only if it
        has no other)."""
        batch = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id")).withColumn("load", F.lit(load))
        if self.spark.catalog.tableExists(self.table):
            known = self.rows().select("text_sha256").hint("merge")
            batch = batch.join(known, "text_sha256", "left_anti")
        (
            batch.write.bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
            .option("path", self.path).mode("append").saveAsTable(self.table)
        )

    def forget(self) -> None:
        """Takes the table out of the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def classify(docs: DataFrame, index: DigestIndex | None = None, load: str | None = None) -> DataFrame:
    """Loads documents into an index (a new one by default) and returns for every row:
    doc_id, text_sha256, row_key, keep_id, group_size and kept.

    With a new index, the smallest doc_id of equal texts stays, since slices load in order
    of id. With an existing index, texts that earlier loads knew keep the id they have, and
    all their new rows are dropped. `load` names the load: running one again under its name,
    with the same documents, gives the same result. Without a name, every run is a new load.
    An empty table returns no rows."""
    spark = docs.sparkSession
    load = load or uuid.uuid4().hex
    own = index or DigestIndex(spark, f"digest_index_{uuid.uuid4().hex[:12]}", scratch_path(spark, "digest-index"))
    digests = text_digests(docs, row_key(docs).alias("row_key"), F.expr("uuid()").alias("row_no"))
    digests = stored(digests, "digests")
    edges = digests.select(F.percentile_approx("doc_id", [i / LOAD_SLICES for i in range(1, LOAD_SLICES)])).first()[0] or []
    slice_no = sum([F.coalesce((F.col("doc_id") > e).cast("int"), F.lit(1)) for e in edges], F.lit(0))
    for i in range(len(edges) + 1):
        own.add(digests.where(slice_no == i), load)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    sizes = digests.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), first.alias("first"))
    keep_row = F.when(F.col("load") == load, F.col("first.row_no"))
    groups = sizes.join(own.rows().hint("merge"), "text_sha256").select("text_sha256", "group_size", "keep_id", keep_row.alias("keep_row"))
    groups = stored(groups, "digest-groups")
    if index is None:
        own.forget()
    kept = F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False))
    return skewed_lookup(digests, groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "row_key"
    )


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too: doc_id, keep_id (the id of the row that
    stays), group_size, kept and text_sha256. Of rows that repeat an id and a text, one
    stays."""
    return classify(docs).drop("row_key")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None, load: str | None = None) -> DataFrame:
    """The documents whose text is the first of its kind, with all their columns. `index` and
    `load` are those of `classify`."""
    return one_row_each(docs, classify(docs, index, load).where("kept"))
