"""Hard negatives against a plain comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<float>, label int, score string, low string"


def brute_force(rows, low=80, high=100):
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (v, label)), (v, label))
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, (v, label) in usable.items()}
    found = []
    for a, (v, label) in whole.items():
        if a % 10:
            continue
        scores = sorted(
            (-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in whole.items() if i != a and len(w) == len(v)
        )
        for score, p, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:5]
            found += [(a, p, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(near)]
    return sorted(found)


def mined(spark, rows, **options):
    got = hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, **options)
    return sorted(tuple(r) for r in got.collect())


def some_vectors(n, size, labels=4, spread=1.0):
    draw = np.random.default_rng(n + size)
    centres = draw.normal(size=(labels, size))
    return [
        (i, (centres[(i + (i % 3 == 0)) % labels] * 0.2 + draw.normal(size=size) * 0.1 * spread).astype(np.float32).tolist(), i % labels, "x", "y")
        for i in range(n)
    ]


@pytest.mark.parametrize("size", [1, 5, 64])
def test_same_as_comparing_all_rows(spark, size):
    rows = some_vectors(300, size)
    assert mined(spark, rows, shard_vectors=90) == brute_force(rows)


def test_other_percentages(spark):
    rows = some_vectors(200, 16)
    assert mined(spark, rows, low_percent=33, high_percent=120) == brute_force(rows, 33, 120)


def test_odd_rows(spark):
    rows = some_vectors(80, 6)
    rows += [rows[10], rows[11], (10, [9.0] * 6, 1, None, None), (100, None, 1, None, None), (101, [1.0, None], 1, None, None),
             (102, [float("nan")] * 6, 1, None, None), (103, [float("inf")] * 6, 1, None, None), (104, [1.0] * 6, None, None, None),
             (None, [1.0] * 6, 1, None, None), (110, [0.0] * 6, 2, None, None), (120, [], 2, None, None), (121, [], 2, None, None)]
    rows += [(200 + i, [0.5, 0.25], i % 2, None, None) for i in range(12)]  # ties
    assert mined(spark, rows) == brute_force(rows)
    assert mined(spark, []) == []


def test_scores_beyond_double_precision(spark):
    rows = [(i, [2.0**22 + i, 3.0 * i, -(2.0**21)], i % 2, None, None) for i in range(30)]
    assert mined(spark, rows) == brute_force(rows)
