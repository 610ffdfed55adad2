"""Export checks against reference SQL and on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.operators import export_checks, prepare
from riskframe.plans import sheet_report
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "name, sql",
    [
        ("parse_timestamp_values", export_checks.PARSE_TIMESTAMP_VALUES_SQL),
        ("flag_text_values", export_checks.FLAG_TEXT_VALUES_SQL),
        ("numeric_text_values", export_checks.NUMERIC_TEXT_VALUES_SQL),
        ("order_sheet_quarantine", export_checks.ORDER_SHEET_QUARANTINE_SQL),
        ("order_sheet_clean", export_checks.ORDER_SHEET_CLEAN_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(sheet_report, name)(spark, sf001), sf001, sql)


def test_timestamp_forms(spark):
    texts = ["2025-03-04 18:22:05", "2025-03-04T18:22:05.000", " 03/04/2025 18:22\t", "2025-02-30 10:00:00",
             "2025-3-4 18:22:05", "03/04/2025 18:22:00", "2025-03-04T18:22:05.1234567", "TBD", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "created_at string")
    got = {r.raw: r.parsed for r in export_checks.parse_timestamp_values(df).collect()}
    assert got["2025-03-04 18:22:05"] == dt.datetime(2025, 3, 4, 18, 22, 5)
    assert got["2025-03-04T18:22:05.000"] == dt.datetime(2025, 3, 4, 18, 22, 5)
    assert got[" 03/04/2025 18:22\t"] == dt.datetime(2025, 3, 4, 18, 22)
    for bad in ["2025-02-30 10:00:00", "2025-3-4 18:22:05", "03/04/2025 18:22:00",
                "2025-03-04T18:22:05.1234567", "TBD", "", None]:
        assert got[bad] is None, bad


def test_flag_words(spark):
    texts = ["1", "0", "TRUE", " YES ", "n", "1.0", "2", "-2", "0.0", "maybe", "", "1e3", "nan", " y ", None]
    df = spark.createDataFrame([(t, None) for t in texts], "received_chargeback string, is_fraudulent_chargeback string")
    got = {r.raw: r.flag for r in export_checks.flag_text_values(df).collect()}
    assert got == {"1": 1, "0": 0, "TRUE": 1, " YES ": 1, "n": 0, "1.0": 1, "2": 1, "-2": 1, "0.0": 0,
                   "maybe": 0, "": 0, "1e3": 1, "nan": 0, " y ": 1, None: 0}


def test_field_profile_marks_missing_and_extra(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:00", "12", "x"), ("junk", "N/A", None)],
                               "created_at string, gov string, note string")
    got = {r.field: r for r in export_checks.order_sheet_field_profile(df).collect()}
    assert len(got) == 26
    assert got["created_at"].unusable == 1 and got["gov"].unusable == 1 and got["gov"].non_null == 2
    assert got["note"].expected is False and got["note"].present is True
    assert got["risk_score"].present is False and got["risk_score"].row_count == 0
    with pytest.raises(ValueError):
        export_checks.order_sheet_field_profile(spark.createDataFrame([("1",)], "gov string"))


def test_quarantine_partitions_the_export(spark, sf001):
    raw = sheet_report._raw_sheet(spark, sf001)
    q = export_checks.order_sheet_quarantine(raw)
    prepared = prepare.prepare_orders(raw)
    kept = prepared.where("delivery_id IS NOT NULL AND created_at IS NOT NULL").count()
    assert kept + q.count() == raw.count()
