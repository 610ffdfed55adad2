"""History features: brute-force reference SQL at scale and hand-checked frame boundaries."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.operators import features, timeline
from riskframe.plans import order_queries
from tests.helpers import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "name, sql",
    [
        ("consumer_age", features.CONSUMER_AGE_SQL),
        ("order_sequences", features.ORDER_SEQUENCES_SQL),
        ("lifetime_addresses", features.LIFETIME_ADDRESSES_SQL),
        ("address_velocity", features.ADDRESS_VELOCITY_SQL),
        ("failed_charge_velocity", features.FAILED_CHARGE_VELOCITY_SQL),
        ("device_history", features.DEVICE_HISTORY_SQL),
        ("consumer_history", features.CONSUMER_HISTORY_SQL),
        ("history_features_build", features.HISTORY_FEATURES_BUILD_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(order_queries, name)(spark, sf001), sf001, sql)


T = dt.datetime(2025, 2, 3, 10, 0)
H = dt.timedelta(hours=1)


def test_frame_boundaries(spark):
    orders = spark.createDataFrame(
        [(1, T, 5, 101, 1), (2, T + H, 5, 102, 0), (3, T + 24 * H, 5, 103, 0)],
        "delivery_id long, created_at timestamp_ntz, consumer_id long, address_id long, received_chargeback int",
    )
    fails = spark.createDataFrame([(1, 5, T), (2, 5, T + H), (2, 5, T + H)],
                                  "attempt_id long, consumer_id long, attempted_at timestamp_ntz")
    assert_rows(features.address_velocity(orders).select("delivery_id", "unique_address_past_1day"),
                [(1, 1), (2, 2), (3, 2)])
    assert_rows(features.failed_charge_velocity(orders, fails).select("delivery_id", "fail_charges_1hr", "fail_charges_1d"),
                [(1, 0, 0), (2, 1, 1), (3, 0, 2)])
    assert_rows(features.consumer_history(orders).select("delivery_id", "cx_pct_chargeback"),
                [(1, 0.0), (2, 1.0), (3, 0.5)])


def test_hot_consumer_spanning_many_chunks(spark):
    # One consumer with orders every 20 minutes over three days: running counts must
    # carry across hour chunks exactly.
    rows = [(i, T + dt.timedelta(minutes=20 * i), 9, i % 4, 0) for i in range(216)]
    orders = spark.createDataFrame(
        rows, "delivery_id long, created_at timestamp_ntz, consumer_id long, address_id long, received_chargeback int")
    seq = {r.delivery_id: r for r in features.order_sequences(
        orders.withColumns({"device_id": orders.address_id * 0 + 1, "card_id": orders.address_id})).collect()}
    assert all(seq[i].cx_order_num == i + 1 for i in range(216))
    assert all(seq[i].cx_address_order_num == i // 4 + 1 for i in range(216))
    vel = {r.delivery_id: r for r in features.address_velocity(orders).collect()}
    assert vel[0].unique_address_past_1day == 1 and vel[3].unique_address_past_1day == 4
    life = {r.delivery_id: r.cx_unique_addresses for r in features.lifetime_addresses(orders).collect()}
    assert life[2] == 3 and life[200] == 4


def test_null_time_and_keys(spark):
    orders = spark.createDataFrame(
        [(1, T, 5, None, 0), (2, None, 5, 7, 1), (3, T + H, 5, 7, 0)],
        "delivery_id long, created_at timestamp_ntz, consumer_id long, device_id long, received_chargeback int")
    dev = {r.delivery_id: r for r in features.device_history(orders).collect()}
    assert dev[1].device_deliveries is None and dev[2].device_deliveries is None
    assert dev[3].device_deliveries == 1 and dev[3].device_pct_chargeback == 0.0
    hist = {r.delivery_id: r for r in features.consumer_history(orders).collect()}
    assert hist[2].ccr_past_deliveries is None and hist[3].ccr_past_deliveries == 1


def test_large_consumers_and_devices_are_split_by_time(spark, sf001, monkeypatch):
    whole = order_queries.history_features_build(spark, sf001).collect()
    monkeypatch.setattr(timeline, "WHOLE_ROWS", 20)
    assert_rows(order_queries.history_features_build(spark, sf001), whole)


def test_ordinary_consumers_are_shuffled_once(spark, sf0001):
    built = order_queries.history_features_build(spark, sf0001)
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(consumer_id") == 1 and "_chunk" not in plan


def test_orders_are_not_joined_back_and_tasks_stay_small(spark, sf0001, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_ROWS", 10)
    for query in (order_queries.failed_charge_velocity, order_queries.history_features_build):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "REPARTITION_BY_NUM" in plan
