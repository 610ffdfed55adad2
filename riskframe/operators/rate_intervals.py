"""How certain each segment's fraud rate is, given that one account can place many orders.

Accounts are redrawn with replacement, each with all its orders, and the rates of many such
redraws show how far chance moves them. A redraw needs no orders: accounts with equal
numbers of orders and frauds in a segment are alike, and how often such a kind is
drawn follows a multinomial distribution. So redraws run over a short table of kinds.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.binning import with_value_bin
from riskframe.session import ship_package

REDRAWS = 4000
QUANTILES = (0.025, 0.975)
READ = ["consumer_id", "platform", "gov_dollars", "fraud_flag"]


def redrawn_rates(orders, fraudulent, accounts, all_accounts: int, seed: int, redraws: int = REDRAWS) -> np.ndarray:
    """The fraud rate of a segment in each redraw that leaves it any order. Kinds of accounts
    are given by their orders and frauds in the segment and by the number of such accounts."""
    draw = np.random.default_rng(seed)
    total, hits, left, open_accounts = (np.zeros(redraws, np.int64) for _ in range(4))
    left[:], open_accounts = all_accounts, all_accounts
    for n, f, count in zip(orders, fraudulent, accounts):
        drawn = draw.binomial(left, count / open_accounts)
        total, hits, left, open_accounts = total + n * drawn, hits + f * drawn, left - drawn, open_accounts - count
    return hits[total > 0] / total[total > 0]


def _interval(kinds: pd.DataFrame) -> pd.DataFrame:
    kinds = kinds.sort_values(["orders", "fraudulent"])
    name = f"{kinds['dimension'].iloc[0]}={kinds['segment'].iloc[0]}"
    rates = redrawn_rates(kinds["orders"], kinds["fraudulent"], kinds["accounts"], int(kinds["all_accounts"].iloc[0]), zlib.crc32(name.encode()))
    low, high = np.quantile(rates, QUANTILES, method="inverted_cdf")
    orders, fraudulent = (int((kinds[c] * kinds["accounts"]).sum()) for c in ("orders", "fraudulent"))
    return pd.DataFrame([[*kinds.iloc[0][["dimension", "segment"]], orders, fraudulent, fraudulent / orders, low, high]])


def rate_intervals(prepared: DataFrame) -> DataFrame:
    """Per segment (``dimension`` overall, platform or value_bin, and ``segment``, its value as
    text): orders, fraudulent, fraud_rate, and rate_low and rate_high, which 95% of redraws
    stay within. A row without consumer_id is an account of its own. The same rows give the
    same result in any order. Without orders there is no row."""
    ship_package(prepared.sparkSession)
    binned = with_value_bin(prepared.select(*READ))
    segments = F.array(*[
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
        for name, value in (("overall", F.lit(None)), ("platform", F.col("platform")), ("value_bin", F.col("bin")))
    ])
    rows = binned.select("consumer_id", "fraud_flag", F.inline(segments))
    # Rows without account are told apart by their flag alone and counted as accounts of one order.
    alone = F.col("consumer_id").isNull()
    per_account = rows.groupBy("dimension", "segment", "consumer_id", F.when(alone, F.col("fraud_flag")).alias("flag")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fraud_flag").alias("f")
    )
    kinds = per_account.groupBy(
        "dimension", "segment", F.when(alone, 1).otherwise(F.col("n")).alias("orders"), F.when(alone, F.col("flag")).otherwise(F.col("f")).alias("fraudulent")
    ).agg(F.sum(F.when(alone, F.col("n")).otherwise(1)).alias("accounts"))
    overall = kinds.where("dimension = 'overall'").agg(F.sum("accounts").alias("all_accounts"))
    schema = "dimension string, segment string, orders bigint, fraudulent bigint, fraud_rate double, rate_low double, rate_high double"
    return kinds.crossJoin(F.broadcast(overall)).groupBy("dimension", "segment").applyInPandas(_interval, schema)
