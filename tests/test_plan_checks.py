"""Plan checks: results ignore partitioning, lazy queries keep Python out of the plan,
and windows without a partition key only run over bounded inputs."""

from __future__ import annotations

import re

import pytest

from riskframe.operators import metrics, prepare
from riskframe.plans import order_queries, sheet_report
from riskframe.sources import load_order_sheet
from tests.helpers import assert_rows

SHEET_QUERIES = [
    "order_sheet_clean", "overall_kpis", "daily_trends", "daily_trends_gap_filled", "date_range", "rate_by_platform",
    "rate_by_address_count", "rate_by_failed_charges", "rate_by_weekday_hour", "weekday_hour_matrix",
    "value_decile_edges", "rate_by_value_decile", "rate_by_platform_value_decile", "label_correlations",
    "top_predictors", "period_over_period", "rate_trend", "cost_trend", "score_fraud_correlation",
    "platform_extremes", "address_insight", "failed_charge_tiers", "value_bin_extremes", "parse_timestamp_values",
    "flag_text_values", "numeric_text_values", "order_sheet_field_profile", "order_sheet_quarantine",
]
ORDER_QUERIES = [
    "order_log_current", "order_log_version_report", "late_arrival_profile", "dispute_current_state",
    "reason_fraud_map", "dispute_outcomes_by_reason", "chargeback_labels", "chargeback_lag_profile", "consumer_age",
    "order_sequences", "lifetime_addresses", "address_velocity", "failed_charge_velocity", "device_history",
    "consumer_history", "history_features_build", "flag_hot_windows", "flag_failed_payments",
    "flag_address_velocity", "flag_risky_device", "flag_high_score", "flag_high_value", "flag_risky_platform",
    "threshold_sweep", "score_threshold_optimize", "score_calibration", "weekly_chargeback_cost",
    "consumer_risk_profile", "device_sharing", "new_address_first_order_risk", "consumer_age_cohorts",
    "approx_daily_distinct_entities", "approx_value_deciles", "score_outcome_feedback", "card_testing_bursts",
]
PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")
# Windows without a partition key are allowed only over one row per day (cost trend), per
# chosen predictor or per threshold.
BOUNDED_GLOBAL_WINDOWS = {"cost_trend", "top_predictors", "threshold_sweep", "score_threshold_optimize"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SHEET_QUERIES + ORDER_QUERIES)
def test_no_python_and_no_global_windows(spark, sf0001, name):
    module = sheet_report if name in SHEET_QUERIES else order_queries
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert not PYTHON_NODES.search(plan), name
    global_window = re.search(r"windowspecdefinition\((?:\w+#\d+ (?:ASC|DESC) NULLS (?:FIRST|LAST), )*specifiedwindowframe", plan)
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not global_window, name


def test_results_ignore_partitioning(spark, sf001):
    raw = load_order_sheet(spark, f"{sf001}/order_sheet.parquet")
    one = prepare.prepare_orders(raw.repartition(1))
    many = prepare.prepare_orders(raw.repartition(13, "platform"))
    for fn in (metrics.overall_kpis, metrics.daily_trends, metrics.rate_by_weekday_hour, metrics.weekday_hour_matrix):
        assert_rows(fn(many), fn(one).collect())
