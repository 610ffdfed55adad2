"""The cube of fraud rates against separate groupings, and its probabilities against exact sums."""

from __future__ import annotations

import os
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from riskframe.operators.rate_cube import FRAUD_RATE_CUBE_SQL, chance_threshold, upper_tail
from riskframe.plans import sheet_report
from tests.helpers import assert_matches_sql


def exact_tail(n, k, p):
    p = Fraction(p)
    return float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def test_upper_tail():
    cases = [(n, k, p) for n in (1, 2, 7, 60, 300) for k in {0, 1, n // 3, n // 2, n} for p in (0.001, 0.03, 0.5, 0.97)]
    got = upper_tail(*zip(*cases))
    for case, tail in zip(cases, got):
        assert tail == pytest.approx(exact_tail(*case), rel=1e-9, abs=1e-14), case
    assert upper_tail([5, 5, 5], [0, 3, 5], [0.0, 0.0, 1.0]).tolist() == [1.0, 0.0, 1.0]


def test_many_trials():
    assert upper_tail(10**7, 10**5, 0.01) == pytest.approx(0.5008, abs=1e-3)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cube_equals_separate_groupings(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    cube = sheet_report.fraud_rate_cube(spark, folder)
    assert_matches_sql(cube.drop("above_chance"), folder, FRAUD_RATE_CUBE_SQL)
    rows = cube.select("grouped_by", "orders", "fraudulent", "above_chance").collect()
    whole = next(r for r in rows if r.grouped_by == "")
    counts = {(r.orders, r.fraudulent) for r in rows}
    tails = dict(zip(counts, upper_tail(*zip(*[(n, f, whole.fraudulent / whole.orders) for n, f in counts]))))
    ranked = sorted(tails[r.orders, r.fraudulent] for r in rows)
    limit = max((t for i, t in enumerate(ranked) if t <= 0.05 * (i + 1) / len(ranked)), default=-1)
    assert all(r.above_chance == (tails[r.orders, r.fraudulent] <= limit) for r in rows)


def test_threshold_with_ties_and_without_finds(spark):
    tails = [(0.0, 1), (0.001, 2), (0.02, 4), (0.03, 3), (0.9, 10)]
    got = chance_threshold(spark.createDataFrame(tails, "tail double, rows long")).first().threshold
    assert got == 0.001 or got == max(t for i, (t, _) in enumerate(tails) if t <= 0.05 * sum(n for _, n in tails[: i + 1]) / 20)
    assert chance_threshold(spark.createDataFrame([(0.5, 3)], "tail double, rows long")).first().threshold is None


def test_empty_export(spark):
    from riskframe.operators.rate_cube import READ, fraud_rate_cube

    empty = spark.range(0).select(*[F.lit(None).cast("string" if c == "platform" else "int" if c in ("dow", "hour", "fraud_flag") else "double").alias(c) for c in READ])
    assert fraud_rate_cube(empty).collect() == []
