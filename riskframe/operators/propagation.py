"""Risk that spreads from accounts with known fraud to accounts linked with them.

Accounts and the devices, cards and addresses they order with form a weighted graph. An
account's risk is a mix of its own record and the mean risk of what it uses; that of a device,
card or address is the mean risk of its accounts. The unique solution is approached from below
by passing risk along the links. Every step's gains are a fixed linear map of the last
step's, so once they shrink everywhere by a common factor, the rest to come is bounded
and the loop can stop with a known relative error for every account.

Most devices, cards and addresses belong to one account and only hand its own risk back. That
part is solved directly, so the graph keeps shared ones alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.clusters import LINK_KEYS
from riskframe.operators.joins import hot_keys, skewed_lookup
from riskframe.session import cut_lineage


def _uses(labeled: DataFrame) -> DataFrame:
    """consumer_id, entity and the number of the account's orders with it."""
    kinds = F.array(*[F.when(F.col(k).isNotNull(), F.concat(F.lit(k[0]), F.col(k).cast("string"))) for k in LINK_KEYS])
    uses = labeled.select("consumer_id", F.explode(F.array_compact(kinds)).alias("entity"))
    return uses.groupBy("consumer_id", "entity").agg(F.count(F.lit(1)).alias("orders"))


def risk_propagation(labeled: DataFrame, spread: float = 0.5, tolerance: float = 5e-5) -> DataFrame:
    """Per account: known_fraud (1 if an order of it was fraudulent) and risk (0 to 1).

    risk = (1 - spread) * known_fraud + spread * the mean risk of its devices, cards and
    addresses, weighted by its orders with them. Every risk is within ``tolerance`` of the
    exact solution, relative to it; accounts that no chain of links joins to fraud have 0.
    Orders without account are left out."""
    if not 0 <= spread < 1:
        raise ValueError("spread must be at least 0 and below 1")
    orders = labeled.where(F.col("consumer_id").isNotNull())
    accounts = orders.groupBy("consumer_id").agg(F.max("is_fraudulent_chargeback").cast("int").alias("known_fraud"))
    uses = cut_lineage(_uses(orders))
    entities = uses.groupBy("entity").agg(F.sum("orders").alias("entity_orders"), F.count(F.lit(1)).alias("accounts"))
    uses = cut_lineage(skewed_lookup(uses, cut_lineage(entities), "entity"))
    shared = F.col("accounts") > 1
    totals = uses.groupBy("consumer_id").agg(
        F.sum("orders").alias("all_orders"), F.sum(F.when(shared, 0).otherwise(F.col("orders"))).alias("own_orders"),
        F.max(shared).alias("linked"),
    )
    # What only this account uses returns its own risk, which leaves 1 - spread * share of it.
    kept = 1 - F.lit(spread) * F.coalesce(F.col("own_orders") / F.col("all_orders"), F.lit(0.0))
    start = (1 - spread) * F.col("known_fraud") / kept
    accounts = cut_lineage(accounts.join(totals, "consumer_id", "left").withColumns({"start": start, "kept": kept}))
    linked = accounts.where("linked").select("consumer_id", "all_orders", "kept", "start")
    links = cut_lineage(uses.where(shared).join(linked, "consumer_id").select(
        "consumer_id", "entity",
        (F.col("orders") / F.col("entity_orders")).alias("to_entity"),
        (spread * F.col("orders") / F.col("all_orders") / F.col("kept")).alias("to_account"),
    ))
    hot = hot_keys(links, "consumer_id"), hot_keys(links, "entity")
    # `gain` is what the last step added to `risk`.
    risks = linked.select("consumer_id", F.col("start").alias("risk"), F.col("start").alias("gain"))
    settled = False
    while not settled:
        there = skewed_lookup(links, risks.select("consumer_id", "gain"), "consumer_id", hot=hot[0])
        there = there.groupBy("entity").agg(F.sum(F.col("gain") * F.col("to_entity")).alias("gain"))
        back = skewed_lookup(links, there, "entity", hot=hot[1])
        gained = back.groupBy("consumer_id").agg(F.sum(F.col("gain") * F.col("to_account")).alias("next"))
        shrunk = F.when(F.col("next") > 0, F.coalesce(F.try_divide("next", "gain"), F.lit(float("inf"))))
        risks = cut_lineage(risks.join(gained, "consumer_id").select(
            "consumer_id", (F.col("risk") + F.col("next")).alias("risk"), F.col("next").alias("gain"), shrunk.alias("shrunk")
        ))
        factor, share = risks.agg(F.max("shrunk"), F.max(F.try_divide("gain", "risk"))).first()
        settled = factor is None or (factor < 1 and share * factor / (1 - factor) <= tolerance)
    return accounts.join(risks.select("consumer_id", "risk"), "consumer_id", "left").select(
        "consumer_id", "known_fraud", F.least(F.coalesce("risk", "start"), F.lit(1.0)).alias("risk")
    )
