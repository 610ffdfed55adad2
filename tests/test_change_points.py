"""Change points against all possible cuts of short series, and planted shifts."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from riskframe.operators.change_points import best_cuts, rate_change_points

ORDERS = "created_at timestamp_ntz, platform string, is_fraudulent_chargeback int"


def total_cost(orders, fraudulent, cuts):
    rate = sum(fraudulent) / sum(orders)
    cost = 0.0
    for a, b in zip(cuts, [*cuts[1:], len(orders)]):
        own = sum(fraudulent[a:b]) / sum(orders[a:b])
        strays = sum(n * (f / n - own) ** 2 for n, f in zip(orders[a:b], fraudulent[a:b]))
        cost += strays / (rate * (1 - rate)) + 2 * math.log(len(orders))
    return cost


@pytest.mark.parametrize("seed", range(12))
def test_no_other_cuts_cost_less(seed):
    draw = np.random.default_rng(seed)
    days = int(draw.integers(14, 26))
    orders = draw.integers(1, 80, days)
    rates = np.where(np.arange(days) < days // 2, 0.05, 0.05 + 0.3 * draw.random())
    fraudulent = np.maximum(draw.binomial(orders, rates), np.arange(days) == 3)
    options = [
        [0, *cuts] for k in range(3) for cuts in combinations(range(7, days - 6), k)
        if all(b - a >= 7 for a, b in zip([0, *cuts], [*cuts, days]))
    ]
    best = min(total_cost(orders, fraudulent, c) for c in options)
    assert total_cost(orders, fraudulent, best_cuts(orders.astype(float), fraudulent.astype(float))) == pytest.approx(best)


def test_planted_shift(spark):
    start = dt.datetime(2025, 2, 3, 12)
    rows = [(start + dt.timedelta(days=d), " iOS" if i % 2 else "ios", int(i < (2 if d < 20 else 10))) for d in range(40) for i in range(50)]
    rows += [(start + dt.timedelta(days=d), None, 0) for d in range(10)] + [(None, "ios", 1)]
    got = {(r.platform, str(r.start_date)): (str(r.end_date), r.orders, r.fraudulent) for r in rate_change_points(spark.createDataFrame(rows, ORDERS)).collect()}
    assert got == {
        ("ios", "2025-02-03"): ("2025-02-22", 1000, 40), ("ios", "2025-02-23"): ("2025-03-14", 1000, 200),
        (None, "2025-02-03"): ("2025-02-22", 1010, 40), (None, "2025-02-23"): ("2025-03-14", 1000, 200),
        ("unknown", "2025-02-03"): ("2025-02-12", 10, 0),
    }
    assert rate_change_points(spark.createDataFrame([], ORDERS)).collect() == []
