"""Forecast, dispute evidence and blocklist against reference SQL on whole tables."""

from __future__ import annotations

import os

import pytest

from riskframe.operators import blocklist, evidence, forecast
from riskframe.plans import order_queries, publish
from tests.helpers import assert_matches_sql

CASES = [
    (order_queries.chargeback_forecast, forecast.CHARGEBACK_FORECAST_SQL),
    (order_queries.dispute_evidence, evidence.DISPUTE_EVIDENCE_SQL),
    (publish.entity_blocklist, blocklist.ENTITY_BLOCKLIST_SQL),
]


@pytest.mark.parametrize("scale", ["odd-rows", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, data_root, tmp_path, query, sql, scale):
    folder = os.path.join(data_root, scale)
    if scale == "odd-rows":
        # every order repeated, a fifth without device, time or value; disputes without orders
        folder = str(tmp_path)
        source = os.path.join(data_root, "sf0.001")
        log = spark.read.parquet(f"{source}/order_log.parquet")
        names = ["device_id", "created_at", "gov"]
        holes = log.selectExpr(*[f"if(delivery_id % 5 = {names.index(c)}, null, {c}) {c}" if c in names else c for c in log.columns])
        holes.unionByName(holes).write.parquet(f"{folder}/order_log.parquet")
        disputes = spark.read.parquet(f"{source}/disputes.parquet")
        odd = disputes.selectExpr(*["if(dispute_id % 7 = 0, -delivery_id, delivery_id) delivery_id" if c == "delivery_id" else c for c in disputes.columns])
        odd.unionByName(odd).write.parquet(f"{folder}/disputes.parquet")
    df = query(spark, folder)
    assert df.count() > 0
    assert_matches_sql(df, folder, sql)
