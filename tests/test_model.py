"""The fraud model is evaluated on held-out later weeks against the third-party score."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from riskframe.plans import order_queries


def test_model_beats_threshold_on_held_out_weeks(spark, sf001):
    out = tempfile.mkdtemp(prefix="model-")
    scored = order_queries.train_fraud_model(spark, sf001, out)
    aucs = {r.metric: r.value for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert aucs["model_auc"] >= 0.8
    assert aucs["model_auc"] >= aucs["risk_score_auc"] - 0.02
    rows = scored.collect()
    assert rows and all(0.0 <= r.fraud_probability <= 1.0 for r in rows)
    assert len({r.delivery_id for r in rows}) == len(rows)
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{out}/model") is not None


def test_weekly_areas_merge_the_order_log_once(spark, sf0001, monkeypatch, tmp_path):
    merged, current = [], order_queries.current

    def counted(*args):
        merged.append(args)
        return current(*args)

    def scored(spark, folder, out_root, orders=None):
        """Scores without a training run, which this test doesn't need."""
        orders = order_queries.enriched(spark, folder) if orders is None else orders
        return orders.select("delivery_id", "is_fraudulent_chargeback", (F.col("risk_score") / 100).alias("fraud_probability"))

    monkeypatch.setattr(order_queries, "current", counted)
    monkeypatch.setattr(order_queries, "train_fraud_model", scored)
    weekly = order_queries.fraud_model_weekly_auc(spark, sf0001, f"{tmp_path}/history").collect()
    assert len(merged) == 1
    assert sum(r.orders for r in weekly) == current(spark, sf0001).where("created_at IS NOT NULL").count()
