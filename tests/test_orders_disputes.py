"""Order-log merging, dispute states and chargeback labels."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.operators import disputes, order_log
from riskframe.plans import order_queries
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "name, sql",
    [
        ("order_log_current", order_log.CURRENT_ORDERS_SQL),
        ("order_log_version_report", order_log.ORDER_LOG_VERSION_REPORT_SQL),
        ("late_arrival_profile", order_log.LATE_ARRIVAL_PROFILE_SQL),
        ("dispute_current_state", disputes.DISPUTE_STATES_SQL),
        ("reason_fraud_map", disputes.REASON_FRAUD_MAP_SQL),
        ("dispute_outcomes_by_reason", disputes.DISPUTE_OUTCOMES_BY_REASON_SQL),
        ("chargeback_labels", disputes.CHARGEBACK_LABELS_SQL),
        ("chargeback_lag_profile", disputes.CHARGEBACK_LAG_PROFILE_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(order_queries, name)(spark, sf001), sf001, sql)


T0 = dt.datetime(2025, 2, 3, 10, 0)
LOG_SCHEMA = ("delivery_id long, created_at timestamp_ntz, ingested_at timestamp_ntz, consumer_id long, "
              "platform string, device_id long, address_id long, card_id long, gov long, risk_score double, "
              "user_agent string")


def test_current_orders_tie_break_and_idempotence(spark):
    rows = [
        (1, T0, T0, 7, "iOS", 1, 1, 1, 100, 5.0, None),
        (1, T0, T0, 7, "iOS", 1, 1, 1, 100, 5.0, None),  # exact repeat
        (1, T0, T0, 7, "iOS", 1, 1, 1, 200, None, None),  # same instant, higher gov wins
        (2, T0, T0, 8, None, None, None, None, None, None, None),
        (2, T0, T0 + dt.timedelta(hours=1), 8, "Web", None, None, None, 50, 1.0, None),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    cur = {r.delivery_id: r for r in order_log.current_orders(log).collect()}
    assert cur[1].gov == 200 and cur[1].versions == 2
    assert cur[2].platform == "Web" and cur[2].versions == 2
    again = order_log.current_orders(log.unionByName(order_log.current_orders(log).drop("versions")))
    assert sorted(again.collect()) == sorted(order_log.current_orders(log).collect())


def test_dispute_state_precedence_and_cost(spark):
    schema = ("dispute_id long, delivery_id long, reason string, amount long, fee long, "
              "opened_at timestamp_ntz, updated_at timestamp_ntz, status string")
    rows = [
        (10, 1, " Fraudulent ", 500, 15, T0, T0, "needs_response"),
        (10, 1, " Fraudulent ", 500, 15, T0, T0 + dt.timedelta(days=3), "won"),
        (10, 1, " Fraudulent ", 500, 15, T0, T0 + dt.timedelta(days=3), "lost"),
        (11, 1, "NOT_RECEIVED", None, 15, T0, T0, "under_review"),
        (12, 2, None, None, 15, T0, T0, "lost"),
        (13, 99, "general", 10, 15, T0, T0, "lost"),  # matches no order
    ]
    st = disputes.dispute_states(spark.createDataFrame(rows, schema))
    by_id = {r.dispute_id: r for r in st.collect()}
    assert by_id[10].status == "lost" and by_id[10].status_changes == 3 and by_id[10].is_fraud == 1
    assert by_id[11].reason_norm == "not_received" and by_id[11].is_fraud == 0
    log = spark.createDataFrame(
        [(1, T0, T0, 7, "iOS", 1, 1, 1, 1000, 5.0, None), (2, T0, T0, 8, "iOS", 1, 1, 1, None, 5.0, None),
         (3, T0, T0, 9, "iOS", 1, 1, 1, 5, 5.0, None)], LOG_SCHEMA)
    lab = {r.delivery_id: r for r in disputes.chargeback_labels(order_log.current_orders(log), st).collect()}
    assert lab[1].chargeback_cost == 515 + 1015 and lab[1].is_fraudulent_chargeback == 1 and lab[1].disputes == 2
    assert lab[2].chargeback_cost is None and lab[2].received_chargeback == 1
    assert lab[3].chargeback_cost is None and lab[3].received_chargeback == 0
    assert 99 not in lab
