"""Report metrics over the prepared export, checked against reference SQL and by hand."""

from __future__ import annotations

import pytest

from riskframe.operators import metrics, prepare
from riskframe.sources import load_order_sheet
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return prepare.prepare_orders(load_order_sheet(spark, f"{sf001}/order_sheet.parquet")).cache()


@pytest.mark.parametrize(
    "fn, sql",
    [
        (metrics.overall_kpis, metrics.OVERALL_KPIS_SQL),
        (metrics.daily_trends, metrics.DAILY_TRENDS_SQL),
        (metrics.date_range, metrics.DATE_RANGE_SQL),
        (metrics.rate_by_platform, metrics.RATE_BY_PLATFORM_SQL),
        (metrics.rate_by_address_count, metrics.RATE_BY_ADDRESS_COUNT_SQL),
        (metrics.rate_by_failed_charges, metrics.RATE_BY_FAILED_CHARGES_SQL),
        (metrics.rate_by_weekday_hour, metrics.RATE_BY_WEEKDAY_HOUR_SQL),
        (metrics.weekday_hour_matrix, metrics.WEEKDAY_HOUR_MATRIX_SQL),
        (lambda p: metrics.daily_trends_gap_filled(metrics.daily_trends(p)), metrics.DAILY_TRENDS_GAP_FILLED_SQL),
    ],
)
def test_metric_matches_reference_sql(prepared, sf001, fn, sql):
    assert_matches_sql(fn(prepared), sf001, sql)
