"""Propagated risk against the dense solution of its equations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from riskframe.operators.propagation import risk_propagation
from riskframe.plans import order_queries

ORDERS = "consumer_id long, device_id long, card_id long, address_id long, is_fraudulent_chargeback int"


def dense(rows, spread=0.5):
    accounts = sorted({r[0] for r in rows if r[0] is not None})
    uses = Counter((r[0], (kind, key)) for r in rows if r[0] is not None for kind, key in enumerate(r[1:4]) if key is not None)
    entities = sorted({e for _, e in uses})
    w = np.zeros((len(accounts), len(entities)))
    for (c, e), n in uses.items():
        w[accounts.index(c), entities.index(e)] = n
    to_account = w / np.maximum(w.sum(axis=1, keepdims=True), 1)
    to_entity = (w / np.maximum(w.sum(axis=0), 1)).T
    known = np.array([max(r[4] for r in rows if r[0] == c) for c in accounts])
    risk = np.linalg.solve(np.eye(len(accounts)) - spread * to_account @ to_entity, (1 - spread) * known)
    return {c: (k, x) for c, k, x in zip(accounts, known.tolist(), risk.tolist())}


def check(got, want):
    got = {r.consumer_id: r for r in got.collect()}
    assert got.keys() == want.keys()
    for c, (known, risk) in want.items():
        assert got[c].known_fraud == known
        assert (got[c].risk == 0) if risk < 1e-300 else abs(got[c].risk - risk) <= 1e-4 * risk, (c, got[c].risk, risk)


@pytest.mark.parametrize("spread", [0.0, 0.5, 0.9])
def test_same_as_dense_solution(spark, spread):
    draw = np.random.default_rng(5)
    rows = [(int(c), int(d), None if d % 3 else int(c), int(a), int(f < 0.05)) for c, d, a, f in
            zip(draw.integers(0, 60, 200), draw.integers(0, 70, 200), draw.integers(0, 90, 200), draw.random(200))]
    rows += [(100 + i, None, 500 + i, 501 + i, int(i == 0)) for i in range(12)]  # a chain, by cards and addresses
    rows += [(100 + i, None, 500 + i - 1, None, 0) for i in range(1, 12)]
    rows += [(200, None, None, None, 1), (201, 900, None, None, 1), (202, 901, None, None, 0), (None, 900, None, None, 1)]
    check(risk_propagation(spark.createDataFrame(rows, ORDERS), spread), dense(rows, spread))


def test_no_orders(spark):
    assert risk_propagation(spark.createDataFrame([], ORDERS)).collect() == []


def test_whole_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    columns = ["consumer_id", "device_id", "card_id", "address_id", "is_fraudulent_chargeback"]
    rows = [tuple(r) for r in order_queries.labeled_orders(spark, folder).select(*columns).collect()]
    check(order_queries.risk_propagation(spark, folder), dense(rows))
