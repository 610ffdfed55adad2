"""Waits for review against reference SQL and a queue that is served order by order."""

from __future__ import annotations

import os
import random

import pytest

from riskframe.operators.review_waits import HOUR, REVIEW_QUEUE_WAIT_SQL, review_queue_wait, review_starts
from riskframe.plans import order_queries
from tests.helpers import assert_matches_sql, assert_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_one_long_queue(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches_sql(order_queries.review_queue_wait(spark, folder), folder, REVIEW_QUEUE_WAIT_SQL)


def test_orders_are_served_one_by_one(spark):
    draw = random.Random(5)
    at = sorted(draw.choice([0, 3, 4, 30]) * HOUR + draw.randrange(-HOUR, HOUR, 1000) for _ in range(300))
    at += [at[-1]] * 3
    expected = []
    for pct, review in {50: HOUR // 40, 90: HOUR // 7}.items():
        free = at[0]
        for t in at:
            free = max(free, t)
            expected.append((pct, t, free - t))
            free += review
    queued = spark.createDataFrame([(t,) for t in at], "at long")
    assert_rows(review_starts(queued, {50: HOUR // 40, 90: HOUR // 7}), expected)


def test_nothing_flagged(spark):
    assert review_queue_wait(spark.createDataFrame([], "created_at timestamp_ntz, rules_hit int")).count() == 0
