"""The insight digest: at most three findings per section, and a fallback line per
section when its data is missing."""

from __future__ import annotations

from riskframe.operators import prepare
from riskframe.plans import sheet_report
from riskframe.plans.sheet_report import report_tables
from riskframe.operators.digest import insight_digest

SECTIONS = {"trends", "cost", "score", "platform", "addresses", "failed_charges", "order_value"}


def _digest(prepared):
    t = report_tables(prepared)
    return insight_digest(t["rate_trend"], t["cost_trend"], t["score_fraud_correlation"], t["platform_extremes"],
                          t["address_insight"], t["failed_charge_tiers"], t["value_bin_extremes"])


def test_sections_have_at_most_three_findings(spark, sf0001):
    rows = sheet_report.insight_digest(spark, sf0001).collect()
    by_section = {}
    for r in rows:
        by_section.setdefault(r.section, []).append(r.seq)
    assert set(by_section) == SECTIONS
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in by_section.values())
    assert all(r.text for r in rows)


def test_fallback_lines_without_data(spark):
    # An export whose times and values are all unusable text.
    raw = spark.createDataFrame([("junk", "x", None)], "created_at string, gov string, platform string")
    rows = _digest(prepare.prepare_orders(raw)).collect()
    by_section = {r.section: r.text for r in rows if r.seq == 1}
    assert by_section["trends"].startswith("Not enough dated history")
    assert by_section["order_value"].startswith("Order values do not split")
    assert len(rows) >= len(SECTIONS)
