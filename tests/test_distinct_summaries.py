"""Estimates from stored summaries stay near the exact counts, however the rows arrive."""

from __future__ import annotations

import os

import duckdb

from riskframe.operators import distinct_summaries as ds


def near(got, exact):
    return abs(got - exact) <= (2 if exact < 40 else 0.05 * exact)


def exact_counts(folder, first, last):
    return duckdb.sql(
        f"SELECT count(DISTINCT consumer_id), count(DISTINCT device_id), count(DISTINCT address_id), count(DISTINCT card_id) "
        f"FROM '{folder}/order_log.parquet' WHERE CAST(created_at AS DATE) BETWEEN '{first}' AND '{last}'"
    ).fetchall()[0]


def test_late_and_repeated_loads(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/order_log.parquet")
    root = str(tmp_path / "summaries")
    parts = log.randomSplit([1.0, 3.0, 1.0], seed=1)
    for part in (parts[2], parts[0], parts[0], parts[1]):
        summaries = ds.add_to_summaries(part, root)
    got = ds.distinct_in_ranges(summaries).collect()
    dates = duckdb.sql(f"SELECT count(DISTINCT CAST(created_at AS DATE)) FROM '{sf001}/order_log.parquet'").fetchall()[0][0]
    assert len(got) == 3 * dates
    for r in got[:: max(1, len(got) // 25)]:
        first = duckdb.sql(f"SELECT DATE '{r.date}' - {r.days - 1}").fetchall()[0][0]
        assert all(map(near, r[2:], exact_counts(sf001, first, r.date))), r
    assert all(map(near, ds.distinct_between(spark, root, "2025-02-10", "2025-03-20").first(), exact_counts(sf001, "2025-02-10", "2025-03-20")))
    assert tuple(ds.distinct_between(spark, root, "2001-01-01", "2001-01-02").first()) == (0, 0, 0, 0)


def test_odd_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    got = ds.distinct_in_ranges(ds.add_to_summaries(spark.read.parquet(f"{folder}/order_log.parquet"), str(tmp_path / "s")))
    r = got.orderBy("date", "days").collect()[-1]
    assert all(map(near, r[2:], exact_counts(folder, "2025-01-01" if r.days == 84 else r.date, r.date)))
