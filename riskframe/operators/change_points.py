"""Days on which a fraud rate shifted, overall and per platform.

Orders are counted by day first; each series then has one row per calendar day and is cut where that
lowers the total cost most. The cost of a segment is how far its days stray from its own
rate, in units of the series' variance, plus a price for the segment itself, so noise alone
rarely pays for a cut. All cuts are weighed together, not one after another.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import trim_text
from riskframe.session import ship_package

#: Days in a segment, at least.
SHORTEST = 7


def best_cuts(orders: np.ndarray, fraudulent: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the segments of least total cost start, the first (0) included."""
    days = len(orders)
    rate = fraudulent.sum() / orders.sum()
    if days < 2 * shortest or rate in (0, 1):
        return [0]
    n, f, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (orders, fraudulent, fraudulent**2 / orders))
    spread, price = rate * (1 - rate), 2 * math.log(days)
    least = np.full(days + 1, np.inf)  # cost of the first days, best cut
    least[0], start = 0.0, np.zeros(days + 1, int)
    for end in range(shortest, days + 1):
        at = np.arange(end - shortest + 1)
        strays = squares[end] - squares[at] - (f[end] - f[at]) ** 2 / (n[end] - n[at])
        costs = least[at] + strays / spread + price
        start[end] = costs.argmin()
        least[end] = costs[start[end]]
    cuts, end = [], days
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    cuts = best_cuts(series["orders"].to_numpy(float), series["fraudulent"].to_numpy(float))
    number = np.searchsorted(cuts, np.arange(len(series)), side="right")
    found = series.groupby(number).agg(
        platform=("platform", "first"), start_date=("date", "min"), end_date=("date", "max"),
        orders=("orders", "sum"), fraudulent=("fraudulent", "sum"),
    )
    found["fraud_rate"] = found["fraudulent"] / found["orders"]
    return found


def rate_change_points(labeled: DataFrame) -> DataFrame:
    """Segments of steady fraud rate: platform (null for all orders together), start_date,
    end_date, orders, fraudulent and fraud_rate. Every start_date but a series' first is a shift.

    Platform texts count without surrounding white space and letter case, null as
    ``unknown``. Orders without a time are left out. Without orders there is no row."""
    ship_package(labeled.sparkSession)
    platform = F.coalesce(F.lower(trim_text("platform")), F.lit("unknown"))
    daily = labeled.where(F.col("created_at").isNotNull()).groupBy(platform.alias("name"), F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_fraudulent_chargeback").alias("fraudulent")
    )
    both = F.explode(F.array(F.col("name"), F.lit(None).cast("string"))).alias("platform")
    series = daily.select(both, "date", "orders", "fraudulent").groupBy("platform", "date").agg(
        F.sum("orders").alias("orders"), F.sum("fraudulent").alias("fraudulent")
    )
    return series.groupBy("platform").applyInPandas(
        _segments, "platform string, start_date date, end_date date, orders bigint, fraudulent bigint, fraud_rate double"
    )
