"""Deciles, correlations and insights against reference SQL, plus hand-worked edge cases."""

from __future__ import annotations

import pytest

from riskframe.operators import binning, correlations, insights, metrics, prepare
from riskframe.plans import sheet_report
from tests.helpers import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "name, sql",
    [
        ("value_decile_edges", binning.VALUE_DECILE_EDGES_SQL),
        ("rate_by_value_decile", binning.RATE_BY_VALUE_DECILE_SQL),
        ("rate_by_platform_value_decile", binning.RATE_BY_PLATFORM_VALUE_DECILE_SQL),
        ("label_correlations", correlations.LABEL_CORRELATIONS_SQL),
        ("top_predictors", correlations.TOP_PREDICTORS_SQL),
        ("period_over_period", insights.PERIOD_OVER_PERIOD_SQL),
        ("rate_trend", insights.RATE_TREND_SQL),
        ("cost_trend", insights.COST_TREND_SQL),
        ("score_fraud_correlation", insights.SCORE_FRAUD_CORRELATION_SQL),
        ("platform_extremes", insights.PLATFORM_EXTREMES_SQL),
        ("address_insight", insights.ADDRESS_INSIGHT_SQL),
        ("failed_charge_tiers", insights.FAILED_CHARGE_TIERS_SQL),
        ("value_bin_extremes", insights.VALUE_BIN_EXTREMES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(sheet_report, name)(spark, sf001), sf001, sql)


def test_tied_values_share_bins(spark):
    df = spark.createDataFrame([(v, f) for v, f in [(0.0, 0)] * 6 + [(10.0, 1), (20.0, 0), (30.0, 1), (40.0, 0), (50.0, 1)]],
                               "gov_dollars double, fraud_flag int")
    edges = binning.value_decile_edges(df)
    assert [r.edge_dollars for r in edges.orderBy("edge_index").collect()] == [0.0, 10.0, 20.0, 30.0, 40.0, 50.0]
    rates = binning.rate_by_value_decile(df).orderBy("bin").collect()
    assert [r.orders for r in rates] == [7, 1, 1, 1, 1]
    assert rates[0].bin_label == "(-0.001, 10.0]"


def test_constant_value_has_null_bin(spark):
    df = spark.createDataFrame([(5.0, 0), (5.0, 1)], "gov_dollars double, fraud_flag int")
    rows = binning.rate_by_value_decile(df).collect()
    assert len(rows) == 1 and rows[0].bin is None and rows[0].bin_label is None and rows[0].orders == 2


def test_correlation_skips_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 3.0, 1), (2.0, 3.0, 0), (None, 3.0, 1), (5.0, 3.0, 0)],
                               "x double, c double, fraud_flag int")
    got = {r.feature: (r.correlation, r.pairs) for r in correlations.label_correlations(df).collect()}
    assert round(got["x"][0], 6) == -0.693375 and got["x"][1] == 3
    assert got["c"] == (None, 4)


def test_top_predictors_strength_vs_schema(spark):
    # 22 features whose correlation grows with position; the strongest is last.
    rows = [(f"f{i:02d}", i / 100.0, 10, i) for i in range(22)]
    df = spark.createDataFrame(rows, "feature string, correlation double, pairs long, position int")
    strong = {r.feature for r in correlations.top_predictors(df, by="strength").collect()}
    schema = {r.feature for r in correlations.top_predictors(df, by="schema").collect()}
    assert "f21" in strong and "f21" not in schema and len(strong) == len(schema) == 20


def test_calendar_gap_insights(spark):
    days = [(f"2024-01-{d:02d}", float(d)) for d in list(range(1, 14)) + [20]]
    daily = spark.createDataFrame(days, "date string, cb_cost double").selectExpr("CAST(date AS DATE) date", "cb_cost")
    pop = insights.period_over_period(daily, ["cb_cost"]).collect()[0]
    assert (pop.last_mean, pop.prior_mean) == (20.0, 10.0)
    kpis = spark.createDataFrame([(0.0,)], "total_cb_cost double")
    cost = insights.cost_trend(daily, kpis).collect()[0]
    assert (cost.last7_cost, cost.prior7_cost) == (83.0, 28.0)
    with_null = daily.unionByName(spark.createDataFrame([(None, 100.0)], "date date, cb_cost double"))
    assert insights.period_over_period(with_null, ["cb_cost"]).collect()[0].last_mean == 20.0
    cost = insights.cost_trend(with_null, kpis).collect()[0]
    assert (cost.last7_cost, cost.prior7_cost) == (175.0, 35.0)


def test_dirty_orders_by_hand(spark):
    # A hand-made dirty export: padded flags, junk numbers, a null id and a bad time.
    rows = [
        ("1", "2024-01-01 00:30:00", "1000", "iOS", "no", "0", None, "10", "1", "0"),
        ("2", "2024-01-01 00:45:00", "2000", "iOS", " YES ", "t", "3500", "90", "2", "2"),
        ("2", "2024-01-01 13:00:00", "3000", "Web", "1.0", "false", "4500", "abc", "2", "1"),
        ("3", "2024-01-02 09:00:00", "abc", "Web", "maybe", None, None, "20", "2", "0"),
        (None, "2024-01-03 23:59:59", "4000", None, "-2", "Y", "0", "80", "3", "1"),
        ("4", "not a date", "6000", "Android", "0.0", "n", None, None, None, "1"),
    ]
    cols = ("delivery_id created_at gov platform received_chargeback is_fraudulent_chargeback "
            "chargeback_cost risk_score cx_unique_addresses fail_charges_1d").split()
    p = prepare.prepare_orders(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))
    k = metrics.overall_kpis(p).collect()[0]
    assert (k.deliveries, k.chargebacks, k.fraudulent, k.chargeback_rate, k.fraud_rate) == (4, 3, 2, 0.75, 0.5)
    assert k.total_cb_cost == 8000 and round(k.avg_gov_dollars, 6) == 26.666667 and k.avg_risk_score == 50
    daily = {str(r.date): r for r in metrics.daily_trends(p).collect()}
    assert len(daily) == 4 and daily["2024-01-02"].cb_cost == 0
    assert daily["2024-01-03"].deliveries == 0 and daily["2024-01-03"].fraud_rate == 0
    assert_rows(metrics.rate_by_platform(p).select("platform", "fraud_rate"),
                [("Android", 0.0), ("Web", 0.0), ("iOS", 0.5), (None, 1.0)])
    ext = {r.extreme: r.platform for r in insights.platform_extremes(metrics.rate_by_platform(p), metrics.overall_kpis(p)).collect()}
    assert ext == {"highest": None, "lowest": "Android"}
    addr = insights.address_insight(metrics.rate_by_address_count(p), metrics.overall_kpis(p)).collect()[0]
    assert addr.top_count == 3 and round(addr.multi_address_mean, 6) == 0.666667
    tiers = {r.tier: round(r.mean_rate, 6) for r in insights.failed_charge_tiers(metrics.rate_by_failed_charges(p)).collect()}
    assert tiers == {"0": 0.0, ">=1": 0.666667, ">=2": 1.0}


def test_missing_created_at_fails(spark):
    with pytest.raises(ValueError, match="created_at"):
        prepare.prepare_orders(spark.createDataFrame([("1",)], "delivery_id string"))


def test_degenerate_inputs(spark):
    empty = prepare.prepare_orders(spark.createDataFrame([], "created_at string"))
    assert metrics.overall_kpis(empty).collect()[0].deliveries == 0
    assert metrics.date_range(empty).collect()[0].caption == "Data range: —"
    assert binning.value_decile_edges(empty).count() == 0
    bad = prepare.prepare_orders(spark.createDataFrame([("junk",), ("x",)], "created_at string"))
    assert insights.period_over_period(metrics.daily_trends(bad)).count() == 0
    assert sheet_report.digest.insight_digest is not None
