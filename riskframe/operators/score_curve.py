"""The fraud probability of each risk score, never falling as the score rises.

Orders are counted by score first. Neighbouring scores whose rates fall are then pooled until
none do, which is the least-squares fit among all rising curves. Ranges of scores are pooled
side by side; what remains are their steps, and a last pass pools those. N yes-or-no
outcomes allow a curve of only some N ** (2/3) steps, so that pass stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage, ship_package


def pooled(orders, fraudulent) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every step of the fitted curve, and each place's value on it."""
    steps: list[tuple[int, int, int]] = []  # first place, orders, fraudulent
    for place, (n, f) in enumerate(zip(map(int, orders), map(int, fraudulent))):
        while steps and steps[-1][2] * n >= f * steps[-1][1]:
            place, more_n, more_f = steps.pop()
            n, f = n + more_n, f + more_f
        steps.append((place, n, f))
    starts = np.array([s[0] for s in steps], int)
    sizes = np.diff(np.append(starts, len(orders)))
    return np.repeat(starts, sizes), np.repeat([f / n for _, n, f in steps], sizes)


def score_probability(labeled: DataFrame) -> DataFrame:
    """Per distinct risk_score: orders, fraudulent and fraud_probability. Orders without a
    score are left out; without any there is no row."""
    ship_package(labeled.sparkSession)
    counts = labeled.where(F.col("risk_score").isNotNull()).groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_fraudulent_chargeback").cast("bigint").alias("fraudulent")
    )

    def whole(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
        parts = [b for b in batches if len(b)]
        return pd.concat(parts, ignore_index=True) if parts else None

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (rows := whole(batches)) is not None:
            starts, _ = pooled(rows["orders"], rows["fraudulent"])
            yield rows.assign(step=rows["risk_score"].to_numpy()[starts])

    def pool_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (rows := whole(batches)) is not None:
            yield pd.DataFrame({"step": rows["step"], "fraud_probability": pooled(rows["orders"], rows["fraudulent"])[1]})

    in_order = cut_lineage(counts).repartitionByRange("risk_score").sortWithinPartitions("risk_score")
    scores = cut_lineage(in_order.mapInPandas(pool_range, "risk_score double, orders bigint, fraudulent bigint, step double"))
    steps = scores.groupBy("step").agg(F.sum("orders").alias("orders"), F.sum("fraudulent").alias("fraudulent"))
    curve = steps.repartition(1).sortWithinPartitions("step").mapInPandas(pool_steps, "step double, fraud_probability double")
    return scores.join(curve, "step").select("risk_score", "orders", "fraudulent", "fraud_probability")
