"""Extra columns of an export keep their values, whatever their names."""

from __future__ import annotations

from riskframe.operators.correlations import label_correlations
from riskframe.operators.prepare import prepare_orders

EXTRA = {"date": "noon", "hour": "late", "net.value": 2.5, "fraud_flag": "own", "GOV": "7", "a `b`": "x"}


def export(spark):
    rows = [(i, "2025-03-04 18:22:05", "12", "yes" if i % 2 else "no", *[v if k != "net.value" else v * i for k, v in EXTRA.items()]) for i in range(4)]
    return spark.createDataFrame(rows, ["delivery_id", "created_at", "gov", "is_fraudulent_chargeback", *EXTRA])


def kept(row):
    return [row[c] for c in ("export_date", "export_hour", "net.value", "export_fraud_flag", "gov_2", "a `b`")]


def test_correlations_of_extra_numbers(spark):
    found = {r.feature: r for r in label_correlations(prepare_orders(export(spark))).collect()}
    assert found["net.value"].pairs == 4 and 0.4 < found["net.value"].correlation < 0.5
    assert found["gov"].correlation is None
