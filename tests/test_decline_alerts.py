"""Alerts from two streams equal the plain join over all rows, in whatever order files come."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riskframe.operators.decline_alerts import DECLINE_ALERTS_SQL
from riskframe.streaming.decline_alerts import current_alerts, run_decline_alerts
from riskframe.streaming.failed_charges import FAILED_CHARGES_SCHEMA
from riskframe.streaming.order_stream import ORDER_LOG_SCHEMA
from tests.helpers import assert_matches_sql, assert_rows

NOON = dt.datetime(2025, 3, 1, 12)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stopped_streams_equal_the_join(spark, data_root, tmp_path, tables):
    folder = os.path.join(data_root, tables)
    sources = [str(tmp_path / "orders"), str(tmp_path / "declines")]
    parts = [
        # newest orders first, declines by attempt number
        spark.read.parquet(f"{folder}/order_log.parquet").randomSplit([1.0, 1.0, 1.0], seed=3),
        spark.read.parquet(f"{folder}/failed_charges.parquet").randomSplit([1.0, 2.0, 1.0], seed=4),
    ]
    for i in range(3):
        for source, rows in zip(sources, parts):
            rows[i].coalesce(1).write.mode("append").parquet(source)
        got = run_decline_alerts(spark, *sources, str(tmp_path / "work"), files_per_batch=1)
    assert_matches_sql(got, folder, DECLINE_ALERTS_SQL)
    assert_matches_sql(run_decline_alerts(spark, *sources, str(tmp_path / "work")), folder, DECLINE_ALERTS_SQL)


def test_late_declines_and_amended_orders(spark, tmp_path):
    """Made-up orders of one account: bounds of the hour, midnight, a late decline, and
    amendments that end or start a match."""
    minutes = lambda n: dt.timedelta(minutes=n)
    sources, work = [str(tmp_path / "orders"), str(tmp_path / "declines")], str(tmp_path / "work")

    def run(orders, declines):
        orders = [(d, at, NOON + minutes(seen), 1, None, None, None, card, 5, None, None) for d, at, seen, card in orders]
        spark.createDataFrame(orders, ORDER_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(sources[0])
        declines = [(i, 1, card, at, "x", 1) for i, card, at in declines]
        spark.createDataFrame(declines, FAILED_CHARGES_SCHEMA).coalesce(1).write.mode("append").parquet(sources[1])
        return run_decline_alerts(spark, *sources, work)

    midnight = dt.datetime(2025, 3, 2)
    assert current_alerts(spark, work).count() == 0
    got = run([(1, NOON, 0, 7), (2, NOON + minutes(60), 60, 7), (3, midnight, 0, 8), (4, None, 0, 7), (5, NOON, 0, None)],
              [(1, 8, NOON), (1, 8, NOON), (2, 7, NOON - minutes(5)), (3, None, NOON - minutes(5))])
    assert_rows(got, [(2, 1, 7, NOON + minutes(60), 1, 1, NOON)])
    got = run([(2, NOON + minutes(61), 90, 7)], [(4, 9, midnight - minutes(1)), (5, 9, NOON - minutes(60))])
    assert_rows(got, [(3, 1, 8, midnight, 1, 1, midnight - minutes(1)), (1, 1, 7, NOON, 1, 1, NOON - minutes(60))])
    got = run([(1, NOON, 5, 9)], [])
    assert_rows(got, [(3, 1, 8, midnight, 1, 1, midnight - minutes(1)), (1, 1, 9, NOON, 1, 1, NOON - minutes(5))])
