"""Rings of linked consumers: connected components of the "shares a device, card or
address" relation.

No pairs are emitted within a group: each shared entity becomes a star that links all its
consumers to its smallest consumer id, which preserves connectivity with one edge per
(entity, consumer). Components then come from min-label propagation with pointer
jumping: every round each consumer takes the smallest label among itself and its
neighbours, then the label of its label. Labels only decrease and every round is a
checkpointed DataFrame, so the loop survives executor loss and stops when no label
changes, however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import skewed_lookup
from riskframe.session import cut_lineage

LINK_KEYS = ["device_id", "card_id", "address_id"]


def consumer_links(current: DataFrame) -> DataFrame:
    """Star edges (src, dst) between consumers sharing an entity; dst is the entity's
    smallest consumer."""
    uses = None
    for k in LINK_KEYS:
        u = current.where(F.col(k).isNotNull()).select(F.lit(k).alias("kind"), F.col(k).alias("entity"), "consumer_id")
        uses = u if uses is None else uses.unionByName(u)
    uses = uses.dropDuplicates()
    uses = cut_lineage(uses.select(F.concat_ws(":", "kind", "entity").alias("entity"), "consumer_id"))
    hubs = uses.groupBy("entity").agg(F.min("consumer_id").alias("hub"), F.count(F.lit(1)).alias("consumers"))
    # Most entities have one consumer and link nobody.
    hubs = cut_lineage(hubs.where(F.col("consumers") > 1).drop("consumers"))
    edges = skewed_lookup(uses, hubs, "entity")
    edges = edges.where(F.col("consumer_id") != F.col("hub"))
    return edges.select(F.col("consumer_id").alias("src"), F.col("hub").alias("dst")).dropDuplicates()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list, component = the
    smallest node id reachable from it."""
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    sym = cut_lineage(sym.dropDuplicates())
    labels = cut_lineage(sym.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        # In a large ring most nodes share one neighbour, and soon one label.
        neighbour_min = (
            skewed_lookup(sym, labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy("src")
            .agg(F.min("label").alias("nl"))
            .withColumnRenamed("src", "node")
        )
        stepped = cut_lineage(labels.join(neighbour_min, "node").select("node", F.least("label", "nl").alias("label")))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = skewed_lookup(stepped, parent, "label").select("node", F.least("label", "grand").alias("label"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def linked_account_clusters(current: DataFrame) -> DataFrame:
    """One row per consumer in a ring of two or more: the ring id (its smallest consumer
    id) and the ring size."""
    comps = connected_components(consumer_links(current))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("consumer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def ring_risk_summary(rings: DataFrame, labeled: DataFrame) -> DataFrame:
    """Per ring: consumers, orders, disputed and fraudulent orders, fraud rate and cost.

    Orders are first reduced to one row per consumer, so a hot account costs one row in
    the join with the ring table."""
    per_consumer = labeled.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("received_chargeback").alias("disputed"),
        F.sum("is_fraudulent_chargeback").alias("fraudulent"),
        F.coalesce(F.sum("chargeback_cost"), F.lit(0)).alias("cost_cents"),
    )
    joined = rings.join(per_consumer, "consumer_id", "left")
    agg = joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("disputed"), F.lit(0)).cast("bigint").alias("disputed"),
        F.coalesce(F.sum("fraudulent"), F.lit(0)).cast("bigint").alias("fraudulent"),
        F.coalesce(F.sum("cost_cents"), F.lit(0)).cast("bigint").alias("cost_cents"),
    )
    return agg.withColumn(
        "fraud_rate", F.try_divide(F.col("fraudulent").cast("double"), F.col("orders").cast("double"))
    )
