"""Publishing jobs over the order log, charges and disputes: the enriched order table,
the flags table, the ring table, the blocklist, weekly score feedback and the current-orders
upsert. Tables are written as committed versions (see ``riskframe.sources.versioned``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import blocklist, order_log, training_set
from riskframe.plans import order_queries
from riskframe.session import scratch_path
from riskframe.sources.changes import current_rows, rows_of_keys, store_changes
from riskframe.sources.versioned import next_version, publish_parts, publish_table, read_parts


def write_enriched_table(spark: SparkSession, folder: str, out_path: str) -> None:
    """Writes the enriched order table partitioned by order date (null dates together)."""
    enriched = order_queries.history_features_build(spark, folder).withColumn("order_date", F.to_date("created_at"))
    publish_table(enriched, out_path, ["order_date"])


def write_flags_table(spark: SparkSession, folder: str, out_path: str) -> None:
    """Writes the seven rule flags of every current order."""
    publish_table(order_queries.risk_rule_flags(spark, folder), out_path)


def write_cluster_table(spark: SparkSession, folder: str, out_path: str) -> None:
    """Writes the linked-account rings."""
    publish_table(order_queries.linked_account_clusters(spark, folder), out_path)


def write_risk_table(spark: SparkSession, folder: str, out_path: str) -> None:
    """Writes the propagated risk of every account."""
    publish_table(order_queries.risk_propagation(spark, folder), out_path)


def write_score_curve(spark: SparkSession, folder: str, out_path: str) -> None:
    """Writes the lookup table from risk score to fraud probability."""
    publish_table(order_queries.score_probability(spark, folder), out_path)


def publish_blocklist(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Commits the current blocklist as the next version of the table at ``root`` and returns
    it; readers see the old list or the new one, never a part."""
    listed = blocklist.entity_blocklist(order_queries.labeled_orders(spark, folder), order_queries.states(spark, folder))
    return publish_table(listed, root)


def entity_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the blocklist to a fresh scratch table and returns it."""
    return publish_blocklist(spark, folder, scratch_path(spark, "blocklist"))


def publish_training_set(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Commits the fraud model's training rows, which know only the chargebacks known at order
    time, as the next version of the table at ``root`` and returns them."""
    enriched = order_queries.enriched(spark, folder)
    return publish_table(training_set.point_in_time_training_set(enriched, order_queries.states(spark, folder)), root)


def point_in_time_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the training rows to a fresh scratch table and returns them."""
    return publish_training_set(spark, folder, scratch_path(spark, "training-set"))


def _week_fingerprints(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint and row count per week."""
    h = F.xxhash64(*[F.col(c) for c in df.columns if c != "week_start"])
    return df.groupBy("week_start").agg(F.sum(h.cast("decimal(38,0)")).alias("fp"), F.count(F.lit(1)).alias("n"))


def publish_score_feedback(spark: SparkSession, folder: str, out_root: str) -> list[str]:
    """Publishes scored orders with their final outcomes, one folder per week_start, and returns
    the weeks written: those whose rows changed, each whole. A week that has no rows any more
    is left out of the table. Read it with ``read_score_feedback``."""
    return publish_feedback(order_queries.score_outcome_feedback(spark, folder), out_root)


def publish_feedback(feedback: DataFrame, out_root: str) -> list[str]:
    """Publishes feedback rows as ``publish_score_feedback`` does."""
    feedback = feedback.persist()
    new = _week_fingerprints(feedback)
    stored = read_score_feedback(feedback.sparkSession, out_root)
    if stored is not None:
        old = _week_fingerprints(stored).toDF("week_start", "old_fp", "old_n")
        same = F.col("fp").eqNullSafe(F.col("old_fp")) & F.col("n").eqNullSafe(F.col("old_n"))
        new = new.join(old, "week_start", "full").where(~same)
    weeks = sorted(r.week_start for r in new.select("week_start").collect())
    if weeks:
        publish_parts(feedback, out_root, "week_start", weeks)
    feedback.unpersist()
    return [str(w) for w in weeks]


def read_score_feedback(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The published feedback of all weeks, or None before there is any."""
    return read_parts(spark, out_root, "week_start")


def _fingerprint(df: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in order_log.LOG_COLUMNS]
    return df.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.xxhash64(F.lit("riskframe"), *cols))


def merge_current_orders(spark: SparkSession, new_rows: DataFrame, root: str) -> DataFrame:
    """Upserts order-log rows into the current-orders table at ``root``: per delivery the
    newest ingested_at wins (ties as in ``current_orders``) and ``versions`` counts the
    distinct rows ever merged. Row fingerprints are kept beside the table, so rows merged
    twice never count twice. Only deliveries with new rows are written. A merge is complete
    once its orders are committed, and the next one reads the fingerprints below that version,
    so a stopped merge is simply rerun."""
    version = next_version(spark, f"{root}/current")
    row_keys = ["delivery_id", "_h1", "_h2"]
    rows = _fingerprint(new_rows.select(*order_log.LOG_COLUMNS)).dropDuplicates(row_keys)
    seen = rows_of_keys(rows, f"{root}/seen", row_keys, below=version)
    if seen is not None:
        rows = rows.join(seen, row_keys, "left_anti")
    rows = rows.persist()
    candidates = rows.drop("_h1", "_h2").withColumn("versions", F.lit(0))
    prev = rows_of_keys(rows, f"{root}/current", ["delivery_id"], below=version)
    if prev is not None:
        candidates = candidates.unionByName(prev)
    order_key = F.struct("ingested_at", *order_log.TIE_BREAK)
    payload = F.struct(*order_log.LOG_COLUMNS[1:])
    added = rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("added"))
    best = candidates.groupBy("delivery_id").agg(F.max_by(payload, order_key).alias("row"), F.sum("versions").alias("old"))
    updated = best.join(added, "delivery_id").select(
        "delivery_id", *[F.col(f"row.{c}").alias(c) for c in order_log.LOG_COLUMNS[1:]],
        (F.col("old") + F.col("added")).cast("int").alias("versions"),
    )
    store_changes(rows.select(*row_keys), f"{root}/seen", row_keys, version)
    store_changes(updated, f"{root}/current", ["delivery_id"], version)
    rows.unpersist()
    return current_rows(spark, f"{root}/current", ["delivery_id"])
