"""Rate intervals against redrawing whole accounts one by one."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from riskframe.operators.rate_intervals import rate_intervals

ROWS = "consumer_id long, platform string, gov_dollars double, fraud_flag int"


def some_orders():
    draw = np.random.default_rng(8)
    rows = []
    for account in range(150):
        risky = draw.random() < 0.2
        for _ in range(int(draw.integers(1, 12))):
            rows.append((account, str(draw.choice(["ios", "web"])), float(draw.integers(1, 90)), int(draw.random() < (0.5 if risky else 0.02))))
    return rows + [(None, None, 5.0, i % 4 == 0 and 1 or 0) for i in range(30)]


def test_redrawn_accounts(spark):
    rows = some_orders()
    got = rate_intervals(spark.createDataFrame(rows, ROWS)).collect()
    again = rate_intervals(spark.createDataFrame(rows[::-1], ROWS).repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))

    accounts = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for i, (consumer, platform, _, flag) in enumerate(rows):
        for segment in (("overall", None), ("platform", platform)):
            own = accounts[("alone", i) if consumer is None else consumer][segment]
            own[0], own[1] = own[0] + 1, own[1] + flag
    draw, names = np.random.default_rng(1), list(accounts)
    times = draw.multinomial(len(names), np.full(len(names), 1 / len(names)), size=20000)
    checked = 0
    for r in got:
        if r.dimension != "value_bin":
            counts = np.array([accounts[a].get((r.dimension, r.segment), [0, 0]) for a in names])
            totals = times @ counts
            rates = totals[totals[:, 0] > 0, 1] / totals[totals[:, 0] > 0, 0]
            assert (r.orders, r.fraudulent) == tuple(counts.sum(axis=0))
            assert (rates < r.rate_low).mean() <= 0.05 and (rates <= r.rate_low).mean() >= 0.005
            assert (rates > r.rate_high).mean() <= 0.05 and (rates >= r.rate_high).mean() >= 0.005
            checked += 1
    assert checked == 4
    assert sum(r.orders for r in got if r.dimension == "value_bin") == len(rows)


def test_no_orders(spark):
    assert rate_intervals(spark.createDataFrame([], ROWS)).collect() == []
