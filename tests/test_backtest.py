"""The weekly rule replay against snapshots taken anew for every week."""

from __future__ import annotations

import datetime as dt

from riskframe.operators import timeline
from riskframe.operators.backtest import RULE_BACKTEST_WEEKLY_SQL, _known_address_cut
from riskframe.plans import order_queries
from tests.helpers import assert_matches_sql, assert_rows


def test_replay_matches_weekly_snapshots(spark, sf0001):
    got = order_queries.rule_backtest_weekly(spark, sf0001)
    assert got.count() > 0
    assert_matches_sql(got, sf0001, RULE_BACKTEST_WEEKLY_SQL)


def test_weekly_address_counts_shuffle_orders_once(spark, monkeypatch):
    start = dt.datetime(2025, 2, 3)
    rows = [(i, i % 3, 5 + i % 2, start + dt.timedelta(minutes=i), i % 7, i % 11) for i in range(200)]
    spans = spark.createDataFrame(rows, "delivery_id long, since int, until int, created_at timestamp_ntz, consumer_id long, address_id long")
    whole = _known_address_cut(spans)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(consumer_id") == 1 and "hashpartitioning(week#" in plan and "_chunk" not in plan
    expected = whole.collect()
    monkeypatch.setattr(timeline, "WHOLE_ROWS", 10)
    assert len(expected) == 6
    assert_rows(_known_address_cut(spans), expected)
