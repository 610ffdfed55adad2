"""Risk rules, their monitoring and the labeled-order profiles against reference SQL."""

from __future__ import annotations

import pytest

from riskframe.operators import profiles, rules
from riskframe.plans import order_queries
from tests.helpers import duck_rows


def test_every_rule_flags_some_and_not_all(spark, sf001):
    flags = order_queries.risk_rule_flags(spark, sf001).cache()
    n = flags.count()
    for k in rules.RULE_KEYS:
        hit = flags.where(k).count()
        assert 0 < hit < n, k
    recs = order_queries.rule_recommendations(spark, sf001).count()
    assert recs == flags.agg({"rules_hit": "sum"}).collect()[0][0]


def test_approximate_distinct_counts_within_bounds(spark, sf001):
    got = {r.date: r for r in order_queries.approx_daily_distinct_entities(spark, sf001).collect()}
    _, exact = duck_rows(sf001, f"""WITH cur AS ({__import__('riskframe.operators.order_log', fromlist=['x']).CURRENT_ORDERS_SQL})
        SELECT CAST(created_at AS DATE), count(*), count(DISTINCT consumer_id), count(DISTINCT device_id),
               count(DISTINCT address_id), count(DISTINCT card_id) FROM cur WHERE created_at IS NOT NULL GROUP BY 1""")
    assert len(exact) == len(got)
    for d, orders, *distinct in exact:
        r = got[d]
        assert r.orders == orders
        for est, true in zip([r.consumers, r.devices, r.addresses, r.cards], distinct):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true), (d, est, true)


def test_approximate_deciles_rank_error(spark, sf001):
    rows = order_queries.approx_value_deciles(spark, sf001).collect()
    values = sorted(r.gov for r in order_queries.current(spark, sf001).where("gov IS NOT NULL").select("gov").collect())
    n = len(values)
    import bisect
    assert len(rows) == 9
    for r in rows:
        below = bisect.bisect_left(values, r.gov_cents)
        at_or_below = bisect.bisect_right(values, r.gov_cents)
        assert r.gov_cents in set(values)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


def test_rule_flags_do_not_shuffle_the_orders(spark, sf0001):
    plan = order_queries.risk_rule_flags(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "_salt" in plan
