"""Linked devices against comparing every device with every other."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from riskframe.operators.device_links import device_relinking, share_found
from riskframe.plans import order_queries
from tests.helpers import assert_rows

ORDERS = "device_id long, consumer_id long, card_id long, address_id long"


def all_pairs(rows):
    traces = defaultdict(set)
    for device, *keys in rows:
        if device is not None:
            traces[device] |= {(i, k) for i, k in enumerate(keys) if k is not None}
    found = []
    for a, b in combinations(sorted(d for d in traces if traces[d]), 2):
        shared, either = len(traces[a] & traces[b]), len(traces[a] | traces[b])
        if 10 * shared >= 7 * either:
            found.append((a, b, shared, shared / either))
    return found


def test_all_similar_pairs(spark):
    draw = random.Random(2)
    rows = []
    for device in range(150):
        owner = device // 2
        few = 3 if device % 5 else 12
        rows += [(device, owner % 40, draw.choice([owner, owner + 500]), draw.choice([owner % 9, owner + 800, None])) for _ in range(few)]
    rows += [(None, 1, 1, 1), (900, None, None, None), (901, 7777, None, None), (902, 7777, None, None), (902, 7777, None, None)]
    rows += [(950, i, i, i) for i in range(300)]  # far more traces than any other
    want = all_pairs(rows)
    orders = spark.createDataFrame(rows, ORDERS)
    links = device_relinking(orders)
    assert len(want) > 10
    assert_rows(links, want)
    measured = share_found(links, orders).first()
    assert measured.pairs == measured.found


def test_no_devices(spark):
    assert device_relinking(spark.createDataFrame([], ORDERS)).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = [tuple(r) for r in order_queries.current(spark, folder).select("device_id", "consumer_id", "card_id", "address_id").collect()]
    assert_rows(order_queries.device_relinking(spark, folder), all_pairs(rows))
