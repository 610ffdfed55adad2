"""Property checks of the history features against a plain-Python brute force on small
random timelines (ties in time, null addresses, repeated failed charges included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe.operators import features

T0 = dt.datetime(2025, 2, 3)

orders_st = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 72 * 4), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 1)),
    min_size=1, max_size=25,
)
fails_st = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 72 * 4)), max_size=15)


def _brute(orders, fails):
    out = {}
    for i, (c, t, a, cb) in enumerate(orders):
        key = (t, i)
        mine = [(t2, j, a2, cb2) for j, (c2, t2, a2, cb2) in enumerate(orders) if c2 == c]
        before_eq = [o for o in mine if (o[0], o[1]) <= key]
        earlier = [o for o in mine if (o[0], o[1]) < key]
        addrs_1d = {o[2] for o in mine if o[2] is not None and t - 96 < o[0] <= t}
        attempts = {(aid, ta) for aid, (c2, ta) in enumerate(fails) if c2 == c}
        f1 = sum(1 for _, ta in attempts if t - 4 <= ta < t)
        f24 = sum(1 for _, ta in attempts if t - 96 <= ta < t)
        cbs = sum(o[3] for o in earlier)
        out[i] = (
            len(before_eq),
            len({o[2] for o in before_eq if o[2] is not None}),
            len(addrs_1d),
            f1,
            f24,
            0.0 if not earlier else cbs / len(earlier),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=orders_st, fails=fails_st)
def test_features_equal_brute_force(spark, orders, fails):
    # Times are in quarter hours: 4 per hour, 96 per day.
    q = dt.timedelta(minutes=15)
    rows = [(i, T0 + t * q, c, a, cb) for i, (c, t, a, cb) in enumerate(orders)]
    df = spark.createDataFrame(rows, "delivery_id long, created_at timestamp_ntz, consumer_id long, "
                                     "address_id long, received_chargeback int")
    attempts = [(j, c, T0 + t * q) for j, (c, t) in enumerate(fails)]
    fdf = spark.createDataFrame(attempts + attempts[:3],
                                "attempt_id long, consumer_id long, attempted_at timestamp_ntz")
    seq = {r.delivery_id: r.cx_order_num for r in features.order_sequences(
        df.withColumns({"device_id": df.address_id, "card_id": df.address_id})).collect()}
    addr = {r.delivery_id: r for r in features.address_features(df).collect()}
    fail = {r.delivery_id: r for r in features.failed_charge_velocity(df, fdf).collect()}
    hist = {r.delivery_id: r.cx_pct_chargeback for r in features.consumer_history(df).collect()}
    want = _brute(orders, fails)
    for i, w in want.items():
        got = (seq[i], addr[i].cx_unique_addresses, addr[i].unique_address_past_1day,
               fail[i].fail_charges_1hr, fail[i].fail_charges_1d, hist[i])
        assert got[:5] == w[:5] and abs(got[5] - w[5]) < 1e-12, (i, got, w)
