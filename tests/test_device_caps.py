"""Device caps against a replay of one order after the other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskframe.operators.device_caps import CAPS, device_cap_simulation
from riskframe.plans import order_queries
from tests.helpers import assert_rows

ORDERS = "delivery_id long, device_id long, created_at timestamp_ntz, gov long, is_fraudulent_chargeback int, chargeback_cost long"


def replay(orders) -> list[tuple]:
    """The simulation's rows, worked out order by order."""
    orders = sorted((o for o in orders if o[1] is not None and o[2] is not None), key=lambda o: (o[2], o[0]))
    rows = []
    for cap in CAPS:
        accepted, blocked = {}, []
        for o in orders:
            times = accepted.setdefault(o[1], [])
            if sum(t > o[2] - dt.timedelta(days=1) for t in times) >= cap:
                blocked.append(o)
            else:
                times.append(o[2])
        fraud = [o for o in blocked if o[4] == 1]
        lost = sum(o[3] or 0 for o in blocked if o[4] != 1)
        rows.append((cap, len(orders), len(blocked), len(fraud), len({o[1] for o in blocked}), sum(o[5] or 0 for o in fraud), lost))
    return rows


# With a share of 1 all devices are streamed, with a huge one all are looked up.
@pytest.mark.parametrize("share", [1, 8, 10**9])
def test_both_ways_equal_a_replay(spark, share):
    draw = random.Random(3)
    start = dt.datetime(2025, 3, 1)
    orders = [(n, draw.choice([None, 1, 1, 1, 1, 1, 1, 2, 3, 4, 5]), start + dt.timedelta(hours=draw.choice([0, 6, draw.randrange(200)])),
               draw.choice([None, 900]), draw.choice([0, 0, 1]), draw.choice([None, 1000])) for n in range(500)]
    orders += [(1000, 9, start, 5, 0, None), (1001, 9, start + dt.timedelta(hours=23), 7, 0, None),
               (1002, 9, start + dt.timedelta(hours=24), 11, 0, None), (1003, 9, None, 13, 0, None)]
    assert_rows(device_cap_simulation(spark.createDataFrame(orders, ORDERS), share=share), replay(orders))


def test_whole_tables(spark, sf0001):
    labeled = order_queries.labeled_orders(spark, sf0001)
    expected = replay([tuple(r) for r in labeled.select(*[c.split()[0] for c in ORDERS.split(", ")]).collect()])
    assert_rows(order_queries.device_cap_simulation(spark, sf0001), expected)


def test_no_orders(spark):
    assert_rows(device_cap_simulation(spark.createDataFrame([], ORDERS)), [(cap, 0, 0, 0, 0, 0, 0) for cap in CAPS])
