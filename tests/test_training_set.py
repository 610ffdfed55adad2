"""Training rows that don't look ahead, against reference SQL and on a few orders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riskframe.operators.training_set import POINT_IN_TIME_TRAINING_SET_SQL, known_chargebacks
from riskframe.plans import publish
from tests.helpers import assert_matches_sql, assert_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_counting_order_by_order(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches_sql(publish.point_in_time_training_set(spark, folder), folder, POINT_IN_TIME_TRAINING_SET_SQL)


def test_only_disputes_opened_before_the_order_count(spark):
    def day(n):
        return dt.datetime(2025, 3, n)

    orders = [(1, day(1), 7, 1, None, None), (2, day(5), 7, 1, None, 3), (3, day(9), 7, 2, None, 3), (4, None, 7, 2, None, 3)]
    orders = spark.createDataFrame(orders, "delivery_id long, created_at timestamp_ntz, consumer_id long, device_id long, card_id long, address_id long")
    # Order 1 is disputed twice; order 2's dispute opens just when order 3 is placed.
    states = [(1, day(5)), (1, day(6)), (2, day(9)), (4, day(2))]
    states = spark.createDataFrame(states, "delivery_id long, opened_at timestamp_ntz")
    assert_rows(known_chargebacks(orders, states), [(1, 0, 0, None, None), (2, 1, 0, None, 1), (3, 2, 1, None, 1)])


def test_keys_with_few_orders_are_counted_whole(spark):
    rows = [(i, dt.datetime(2025, 2, 3, i), i % 2, 1, i, None) for i in range(6)]
    orders = spark.createDataFrame(
        rows, "delivery_id long, created_at timestamp_ntz, consumer_id long, device_id long, card_id long, address_id long")
    states = spark.createDataFrame([(0, dt.datetime(2025, 2, 3, 3, 30))], "delivery_id long, opened_at timestamp_ntz")
    known = known_chargebacks(orders, states)
    assert "_chunk" not in known._jdf.queryExecution().executedPlan().toString()
    got = {r.delivery_id: (r.known_consumer_chargebacks, r.known_device_chargebacks, r.known_address_chargebacks) for r in known.collect()}
    assert got == {i: (int(i == 4), int(i > 3), None) for i in range(6)}
