"""Fraud patterns against counting every combination of every fraudulent order."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from riskframe.operators.fraud_patterns import fraud_patterns
from riskframe.plans import order_queries
from tests.helpers import assert_rows


def brute_force(baskets):
    found, fraud = Counter(), [set(i) for f, i in baskets if f]
    for items in fraud:
        found.update(c for n in range(1, len(items) + 1) for c in combinations(sorted(items), n))
    common = {p: n for p, n in found.items() if 100 * n >= 2 * len(fraud)}
    everywhere = Counter()
    frequent = {p[0] for p in common if len(p) == 1}
    for _, items in baskets:
        kept = sorted(set(items) & frequent)
        everywhere.update(c for n in range(1, len(kept) + 1) for c in combinations(kept, n))
    return [(" & ".join(p), n, everywhere[p], n / everywhere[p]) for p, n in common.items()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_same_as_full_enumeration(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    attempts = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/failed_charges.parquet").collect():
        if r.decline_code and r.decline_code.strip():
            attempts[r.consumer_id].append((r.attempted_at, r.decline_code.strip().lower()))
    baskets = []
    for o in order_queries.labeled_orders(spark, folder).collect():
        items = {f"{k}={o[k]}" for k in ("device_id", "address_id", "card_id") if o[k] is not None}
        if o.platform and o.platform.strip():
            items.add(f"platform={o.platform.strip().lower()}")
        if o.created_at is not None:
            items.add(f"hour={o.created_at.hour}")
            recent = attempts[o.consumer_id] if o.consumer_id is not None else []
            items |= {f"decline={c}" for t, c in recent if o.created_at - timedelta(hours=24) <= t < o.created_at}
        baskets.append((o.is_fraudulent_chargeback, items))
    assert_rows(order_queries.fraud_pattern_mining(spark, folder), brute_force(baskets))


def test_no_fraud(spark):
    orders = spark.createDataFrame([(0, ["hour=1"])], "is_fraudulent_chargeback int, items array<string>")
    assert fraud_patterns(orders).collect() == []
    assert fraud_patterns(orders.limit(0)).collect() == []
