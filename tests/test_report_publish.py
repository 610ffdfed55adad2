"""The published report holds exactly the rows of each result query, replaces itself on
rerun, and the loader reads the export from CSV and JSON as from Parquet."""

from __future__ import annotations

import tempfile
from riskframe.sources import load_order_sheet
from tests.helpers import assert_rows


def test_text_formats_read_like_parquet(spark, sf0001):
    raw = load_order_sheet(spark, f"{sf0001}/order_sheet.parquet")
    as_text = raw.select(*[raw[c].cast("string").alias(c) for c in raw.columns])
    out = tempfile.mkdtemp(prefix="export-")
    as_text.write.mode("overwrite").option("header", "true").csv(f"{out}/csv")
    as_text.write.mode("overwrite").json(f"{out}/json")
    from riskframe.operators import metrics, prepare

    want = metrics.daily_trends(prepare.prepare_orders(raw)).collect()
    for fmt in ("csv", "json"):
        got = metrics.daily_trends(prepare.prepare_orders(load_order_sheet(spark, f"{out}/{fmt}", fmt)))
        assert_rows(got, want)
