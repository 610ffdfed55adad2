"""Fraud rates for every combination of the report's segments, with control of chance finds.

Among thousands of segments some have high rates by luck alone. Each row therefore gets the
probability of a count at least as high if fraud fell on all orders alike, and a common
threshold keeps the expected share of false finds among the marked rows low.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.operators.binning import decile_edge_array, with_value_bin
from riskframe.operators.prepare import PREPARED_ORDER_SHEET_SQL
from riskframe.session import cut_lineage, ship_package

SEGMENTS = ["platform", "cx_unique_addresses", "fail_charges_1d", "bin", "dow", "hour"]
#: The columns of the prepared export that a cube needs.
READ = ["platform", "cx_unique_addresses", "fail_charges_1d", "gov_dollars", "dow", "hour", "fraud_flag"]
#: Expected share of chance finds among the marked rows.
FALSE_SHARE = 0.05

_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (_log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)).astype(float)


def _beta_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function where x is below the mean, by its continued
    fraction (evaluated from the front, with a floor under each denominator)."""
    tiny = 1e-300
    c, d = np.ones_like(x), 1 - (a + b) * x / (a + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    total, m = d.copy(), 0
    change = np.full_like(x, 2.0)
    while (np.abs(change - 1) > 1e-14).any():
        m += 1
        change = np.ones_like(x)
        for numerator in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + numerator * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + numerator / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            total *= c * d
            change = c * d
    return np.exp(a * np.log(x) + b * np.log1p(-x) - _log_beta(a, b)) * total / a


def upper_tail(trials, least, chance) -> np.ndarray:
    """The probability of ``least`` or more hits in ``trials`` independent ones."""
    n, k, p = (np.asarray(x, float) for x in np.broadcast_arrays(trials, least, chance))
    found = np.where((k <= 0) | (p >= 1), 1.0, 0.0)
    open_cases = (k > 0) & (k <= n) & (p > 0) & (p < 1)
    a, b, x = k[open_cases], (n - k + 1)[open_cases], p[open_cases]
    below = x < (a + 1) / (a + b + 2)
    some = np.empty_like(x)
    some[below] = _beta_fraction(x[below], a[below], b[below])
    some[~below] = 1 - _beta_fraction(1 - x[~below], b[~below], a[~below])
    found[open_cases] = some
    return found


def chance_threshold(tails: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """One row with the greatest ``tail`` that is at most ``share`` times the part of all
    rows with a tail no greater; null if there is none. ``tails`` has `tail` and the number of
    `rows` with it. Rows are ranked within narrow ranges of tails, which a bounded table puts
    in order, so no task ranks them all."""
    ranged = tails.withColumn("range", F.coalesce(F.floor(8 * F.log2("tail")), F.lit(-10_000)))
    counts = ranged.groupBy("range").agg(F.sum("rows").alias("count"))
    counts = counts.select(
        "range", (F.sum("count").over(W.orderBy("range")) - F.col("count")).alias("below"),
        F.sum("count").over(W.partitionBy(F.lit(0))).alias("all"),
    )
    ranked = ranged.join(F.broadcast(counts), "range")
    no_greater = F.col("below") + F.sum("rows").over(W.partitionBy("range").orderBy("tail"))
    return ranked.withColumn("allowed", share * no_greater / F.col("all")).agg(
        F.max(F.when(F.col("tail") <= F.col("allowed"), F.col("tail"))).alias("threshold")
    )


def fraud_rate_cube(prepared: DataFrame) -> DataFrame:
    """Per combination of values of every subset of SEGMENTS: grouped_by (the subset), the
    values (null outside the subset; inside it, null is a value of its own), orders,
    fraudulent, fraud_rate, and above_chance (whether the count is too high for chance)."""
    ship_package(prepared.sparkSession)
    binned = with_value_bin(prepared, edges=decile_edge_array(prepared))
    cells = cut_lineage(binned.groupBy(*SEGMENTS).agg(F.count(F.lit(1)).alias("orders"), F.sum("fraud_flag").alias("fraudulent")))
    # Reports without orders have no cells, yet a cube has a row of totals then.
    cube = cells.cube(*SEGMENTS).agg(
        F.grouping_id().alias("left_out"), F.sum("orders").alias("orders"), F.sum("fraudulent").alias("fraudulent")
    )
    cube = cut_lineage(cube.where("orders > 0"))
    names = [F.when(F.col("left_out").bitwiseAND(F.lit(1 << i)) == 0, name) for i, name in enumerate(reversed(SEGMENTS))]
    overall = cells.agg((F.sum("fraudulent") / F.sum("orders")).alias("overall"))

    @F.pandas_udf("double")
    def tail_of(orders: pd.Series, fraudulent: pd.Series, overall: pd.Series) -> pd.Series:
        return pd.Series(upper_tail(orders, fraudulent, overall))

    # Many rows share their two counts.
    counts = cube.groupBy("orders", "fraudulent").agg(F.count(F.lit(1)).alias("rows")).crossJoin(F.broadcast(overall))
    tails = cut_lineage(counts.select("orders", "fraudulent", "rows", tail_of("orders", "fraudulent", "overall").alias("tail")))
    marked = tails.crossJoin(F.broadcast(chance_threshold(tails))).select(
        "orders", "fraudulent", F.coalesce(F.col("tail") <= F.col("threshold"), F.lit(False)).alias("above_chance")
    )
    return cube.join(marked, ["orders", "fraudulent"]).select(
        F.concat_ws(",", *reversed(names)).alias("grouped_by"), *SEGMENTS, "orders", F.col("fraudulent").cast("bigint"),
        (F.col("fraudulent") / F.col("orders")).alias("fraud_rate"), "above_chance",
    )


def _reference_sql() -> str:
    from itertools import combinations

    subsets = [s for n in range(len(SEGMENTS) + 1) for s in combinations(SEGMENTS, n)]
    parts = [
        f"SELECT '{','.join(s)}' AS grouped_by, {', '.join(c if c in s else f'NULL AS {c}' for c in SEGMENTS)}, "
        "count(*) AS orders, CAST(sum(fraud_flag) AS BIGINT) AS fraudulent, sum(fraud_flag) / count(*) AS fraud_rate "
        f"FROM binned {'GROUP BY ' + ', '.join(s) if s else 'HAVING count(*) > 0'}"
        for s in subsets
    ]
    edges = ", ".join(f"round(quantile_cont(gov_dollars, {i / 10}), 6)" for i in range(11))
    return f"""
WITH prepared AS ({PREPARED_ORDER_SHEET_SQL}),
edges AS (SELECT list_sort(list_distinct([{edges}])) AS e FROM prepared),
binned AS (SELECT prepared.*, CASE WHEN len(e) > 1 AND gov_dollars <= e[len(e)]
             THEN greatest(1, len(list_filter(e, lambda x: x < gov_dollars))) END AS bin FROM prepared, edges)
{" UNION ALL ".join(parts)}
"""


#: All columns but above_chance.
FRAUD_RATE_CUBE_SQL = _reference_sql()
