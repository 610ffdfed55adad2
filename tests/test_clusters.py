"""Linked-account rings against a brute-force union-find over the same links."""

from __future__ import annotations

from riskframe.operators import clusters
from riskframe.plans import order_queries


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for consumer, *keys in rows:
        find(consumer)
        for kind, k in zip("dca", keys):
            if k is None:
                continue
            if (kind, k) in seen:
                a, b = find(seen[(kind, k)]), find(consumer)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                seen[(kind, k)] = consumer
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_match_union_find(spark, sf001):
    cur = order_queries.current(spark, sf001)
    rows = [tuple(r) for r in cur.select("consumer_id", "device_id", "card_id", "address_id").collect()]
    expected = _union_find(rows)
    got = {r.consumer_id: (r.cluster_id, r.cluster_size) for r in clusters.linked_account_clusters(cur).collect()}
    assert got == expected


def test_long_chain_is_one_ring(spark):
    # A chain of 40 consumers, each sharing a card with the next, plus a loner.
    chain = []
    for i in range(40):
        chain.append((i, None, 100 + i, None))
        chain.append((i + 1, None, 100 + i, None))
    chain.append((999, 5, None, None))
    df = spark.createDataFrame(chain, "consumer_id long, device_id long, card_id long, address_id long")
    got = {r.consumer_id: (r.cluster_id, r.cluster_size) for r in clusters.linked_account_clusters(df).collect()}
    assert len(got) == 41 and set(got.values()) == {(0, 41)} and 999 not in got


def test_ring_summary_by_hand(spark):
    # Two consumers share a device; a third is alone.
    orders = spark.createDataFrame(
        [(1, 10, 5, None, None, 1, 1, 700), (2, 11, 5, None, None, 0, 0, None), (3, 11, None, 9, None, 1, 0, 300),
         (4, 12, 6, None, None, 1, 1, 100)],
        "delivery_id long, consumer_id long, device_id long, card_id long, address_id long, "
        "received_chargeback int, is_fraudulent_chargeback int, chargeback_cost long",
    )
    rings = clusters.linked_account_clusters(orders)
    got = [tuple(r) for r in clusters.ring_risk_summary(rings, orders).collect()]
    assert got == [(10, 2, 3, 2, 1, 1000, 1 / 3)]
