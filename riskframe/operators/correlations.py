"""Correlation of every numeric field with the fraud label, and the top predictors.

All features are reduced together (n correlations, not an n×n matrix) in one aggregation. Its
sums are kept around running means, so large values such as ids stay accurate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.stats import pearson
from riskframe.functions.text import quoted
from riskframe.operators.prepare import PREPARED_ORDER_SHEET_SQL

LABEL_COLUMNS = ("fraud_flag", "is_fraudulent_chargeback")


def numeric_features(df: DataFrame, label: str = "fraud_flag", exclude=()) -> list[str]:
    """Numeric columns in schema order, without the label columns and any excluded names."""
    skip = set(LABEL_COLUMNS) | {label} | set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def label_correlations(
    prepared: DataFrame, label: str = "fraud_flag", exclude=(), keep_position: bool = False
) -> DataFrame:
    """One row per numeric feature: Pearson correlation with the label over rows where the
    feature is non-null (null when constant or fewer than two rows), and that row count.
    With ``keep_position`` a ``position`` column keeps the feature's schema order."""
    found = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), pearson(label, quoted(f)).alias("correlation"),
            F.count(quoted(f)).alias("pairs"), F.lit(i).alias("position"),
        )
        for i, f in enumerate(numeric_features(prepared, label, exclude))
    ])
    out = prepared.agg(found.alias("found")).select(F.inline("found"))
    return out if keep_position else out.drop("position")


def top_predictors(correlations: DataFrame, k: int = 20, by: str = "strength") -> DataFrame:
    """Chooses k features and numbers them by signed correlation for charting.

    ``by="strength"`` picks the highest absolute correlations (nulls last, ties by name);
    ``by="schema"`` picks the first k fields in schema order instead.
    """
    # Rank on 12 decimals so mathematically equal correlations (a field and its rescaled
    # copy) tie exactly and fall back to the name order.
    r = F.round("correlation", 12)
    if by == "strength":
        chosen = correlations.orderBy(F.abs(r).desc_nulls_last(), F.col("feature").asc()).limit(k)
    elif by == "schema":
        chosen = correlations.orderBy("position").limit(k)
    else:
        raise ValueError("by must be 'strength' or 'schema'")
    # At most k rows reach this window, so a single ordering partition is bounded.
    w = Window.orderBy(F.round("correlation", 12).asc_nulls_last(), F.col("feature").asc())
    return chosen.select(
        "feature", "correlation", F.row_number().over(w).cast("int").alias("sort_position")
    )


_FEATURES_SQL = [
    "delivery_id", "consumer_id", "gov", "gov_dollars", "consumer_age_days", "received_chargeback",
    "chargeback_cost", "cx_device_order_num", "cx_address_order_num", "cx_card_order_num", "cx_order_num",
    "cx_unique_addresses", "unique_address_past_1day", "unique_address_past_7day", "risk_score",
    "fail_charges_1hr", "fail_charges_1d", "fail_charges_7d", "device_deliveries", "device_pct_chargeback",
    "ccr_past_deliveries", "ccr_chargeback_deliveries", "cx_pct_chargeback", "hour", "dow",
]

LABEL_CORRELATIONS_SQL = f"""WITH prepared AS ({PREPARED_ORDER_SHEET_SQL})
{" UNION ALL ".join(
    f"SELECT '{f}' AS feature, CASE WHEN var_pop(CAST({f} AS DOUBLE)) FILTER (WHERE {f} IS NOT NULL) > 0 "
    f"AND var_pop(CAST(fraud_flag AS DOUBLE)) FILTER (WHERE {f} IS NOT NULL) > 0 "
    f"THEN corr(CAST(fraud_flag AS DOUBLE), CAST({f} AS DOUBLE)) END AS correlation, count({f}) AS pairs FROM prepared"
    for f in _FEATURES_SQL)}
"""

TOP_PREDICTORS_SQL = f"""WITH c AS ({LABEL_CORRELATIONS_SQL}),
chosen AS (SELECT * FROM c ORDER BY abs(round(correlation, 12)) DESC NULLS LAST, feature LIMIT 20)
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY round(correlation, 12) ASC NULLS LAST, feature) AS INTEGER) AS sort_position
FROM chosen
"""
