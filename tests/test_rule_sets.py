"""The chosen rule sets against reference SQL, and on a day without orders."""

from __future__ import annotations

import os

import pytest

from riskframe.operators.rule_sets import RULE_SET_SELECTION_SQL, rule_set_selection
from riskframe.operators.rules import RULE_KEYS
from riskframe.plans import order_queries
from tests.helpers import assert_matches_sql, assert_rows

FLAGS = ", ".join(f"{k} boolean" for k in RULE_KEYS) + ", created_at timestamp_ntz, is_fraudulent_chargeback int, chargeback_cost long"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_best_of_all_rule_sets(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches_sql(order_queries.rule_set_selection(spark, folder), folder, RULE_SET_SELECTION_SQL)


def test_no_orders(spark):
    got = rule_set_selection(spark.createDataFrame([], FLAGS), [5, 50])
    assert_rows(got, [(5, 0, "", 0, 0, 0), (50, 0, "", 0, 0, 0)])
