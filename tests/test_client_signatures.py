"""Client signatures against reference SQL and on single agent texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators.client_signatures import CLIENT_SIGNATURE_RISK_SQL, client_signature
from riskframe.plans import order_queries
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches_sql(order_queries.client_signature_risk(spark, folder), folder, CLIENT_SIGNATURE_RISK_SQL)


@pytest.mark.parametrize("agent, signature", [
    ("App/7.12 x/3 x/45", "app/0.0 x/0"), ("\tX/1  app/10.2\n", "app/0.0 x/0"), (" ", ""), ("", ""), (None, None),
])
def test_signature(spark, agent, signature):
    row = spark.createDataFrame([(agent,)], "agent string").select(client_signature(F.col("agent"))).first()
    assert row[0] == signature
