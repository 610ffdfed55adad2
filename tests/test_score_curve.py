"""The rising probability curve against its definition, in one range of scores and in many."""

from __future__ import annotations

import random

import pytest

from riskframe.operators.score_curve import score_probability

SCORED = "risk_score double, is_fraudulent_chargeback int"


def rising_curve(rows):
    """By the minimax formula: the largest, over starts up to a score, of the least rate to any end from it on."""
    scores = sorted({s for s, _ in rows if s is not None})
    hits = {s: [f for t, f in rows if t == s] for s in scores}
    n, f = [0], [0]
    for s in scores:
        n.append(n[-1] + len(hits[s]))
        f.append(f[-1] + sum(hits[s]))
    return {
        s: (len(hits[s]), sum(hits[s]), max(min((f[b] - f[a]) / (n[b] - n[a]) for b in range(i + 1, len(n))) for a in range(i + 1)))
        for i, s in enumerate(scores)
    }


@pytest.mark.parametrize("seed", range(3))
def test_same_as_the_definition(spark, seed):
    draw = random.Random(seed)
    rows = [(s := draw.randint(0, 60) / 2, int(draw.random() < s / 60)) for _ in range(400)] + [(None, 1)]
    got = score_probability(spark.createDataFrame(rows, SCORED)).collect()
    want = rising_curve(rows)
    assert {r.risk_score for r in got} == want.keys()
    for r in got:
        assert (r.orders, r.fraudulent) == want[r.risk_score][:2]
        assert r.fraud_probability == pytest.approx(want[r.risk_score][2])


def test_small_tables(spark):
    rows = [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)]
    got = {r.risk_score: r.fraud_probability for r in score_probability(spark.createDataFrame(rows, SCORED)).collect()}
    assert got == {1.0: 0.0, 2.0: 0.5, 3.0: 0.5, 4.0: 1.0}
    assert score_probability(spark.createDataFrame([(None, 1)], SCORED)).collect() == []
