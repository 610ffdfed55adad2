"""Daily rule hits, weekly areas under the ROC curve, and hand-made cases of loading."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.operators.clusters import connected_components
from riskframe.operators.joins import skewed_lookup
from riskframe.operators.prepare import prepare_orders
from riskframe.plans import order_queries
from riskframe.sources import load_order_sheet


def test_skewed_lookup_joins_frequent_and_rare_keys(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i}") for i in range(3000)], "id int, k string")
    table = rows.select("k").distinct().withColumn("size", F.length("k"))
    got = skewed_lookup(rows, table, "k")
    assert got.count() == 3000 and got.where(F.length("k") != F.col("size")).count() == 0


def test_components_of_a_star_and_a_chain(spark):
    edges = [(100, i) for i in range(1, 60)] + [(i, i + 1) for i in range(200, 260)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 1 for i in [*range(1, 60), 100]}, **{i: 200 for i in range(200, 261)}}


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in (("a", "delivery_id,created_at,platform\n1,2025-03-04 18:22:05,iOS\n"),
                       ("b", "platform,extra,created_at,delivery_id\nWeb,x,2025-03-05 18:22:60,2\n")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    got = prepare_orders(load_order_sheet(spark, folder, "csv")).orderBy("delivery_id").collect()
    assert [(r.delivery_id, r.platform, r.extra) for r in got] == [(1, "iOS", None), (2, "Web", "x")]
    assert got[0].created_at == dt.datetime(2025, 3, 4, 18, 22, 5) and got[1].created_at is None


def test_exports_without_ids_and_segments(spark):
    prepared = prepare_orders(spark.createDataFrame([("2025-03-04 18:22:05", "1")] * 3, "created_at string, received_chargeback string"))
    kpis = metrics.overall_kpis(prepared).first()
    assert (kpis.deliveries, kpis.chargeback_rate) == (3, 1.0)
    assert metrics.rate_by_platform(prepared).count() == 0


def test_order_plans_do_not_read_the_agent_text(spark, sf0001):
    plan = order_queries.weekly_chargeback_cost(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "created_at" in plan and "user_agent" not in plan


def test_csv_headers_are_read_once_for_each_layout(spark, tmp_path, monkeypatch):
    for i in range(6):
        names = "delivery_id,created_at" if i % 2 else "created_at,delivery_id"
        values = f"{i},2025-03-04 18:22:05" if i % 2 else f"2025-03-04 18:22:05,{i}"
        (tmp_path / f"part {i}%20+ü.csv").write_text(f"\n{names}\n{values}\n" if i == 3 else f"{names}\n{values}\n")
    (tmp_path / "nothing.csv").write_text("")
    opened, read = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, path, **kw: opened.append(path) or read(self, path, **kw))
    rows = load_order_sheet(spark, str(tmp_path), "csv").collect()
    assert sorted((r.delivery_id, r.created_at) for r in rows) == [(str(i), "2025-03-04 18:22:05") for i in range(6)]
    assert sum(isinstance(path, str) for path in opened) == 2  # the empty file has no header
