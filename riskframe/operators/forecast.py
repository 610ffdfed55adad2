"""Forecast of the final chargeback rate of recent order weeks.

Disputes arrive for months after an order. The share of orders first disputed n weeks after
their own week is learned from all weeks old enough to show it; a recent week then expects
those shares of its orders on top of what it has already seen. Orders are reduced to counts
per week and lag first, so everything after that works on one row per week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.disputes import DISPUTE_STATES_SQL
from riskframe.operators.order_log import CURRENT_ORDERS_SQL


def _weeks_between(early: Column, late: Column) -> Column:
    return F.floor(F.datediff(late, early) / 7).cast("int")


def _week(ts: Column | str) -> Column:
    return F.date_trunc("week", F.to_date(ts)).cast("date")


def chargeback_forecast(current: DataFrame, states: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per week of order time: orders, disputed_so_far, expected_disputed and expected_rate.

    ``as_of`` (by default the latest order date) is the last day that counts, for orders and
    for dispute openings. The oldest week expects no more disputes than it has."""
    timed = current.where(F.col("created_at").isNotNull()).select("delivery_id", F.to_date("created_at").alias("ordered"))
    last = timed.agg(F.max("ordered").alias("as_of")) if as_of is None else timed.sparkSession.range(1).select(F.lit(as_of).alias("as_of"))
    opened = states.groupBy("delivery_id").agg(F.min(F.to_date("opened_at")).alias("opened"))
    rows = timed.join(opened, "delivery_id", "left").crossJoin(F.broadcast(last)).where(F.col("ordered") <= F.col("as_of"))
    week, disputed = _week("ordered"), F.col("opened") <= F.col("as_of")
    counts = rows.groupBy(
        week.alias("week_start"),
        _weeks_between(week, _week("as_of")).alias("age"),
        F.when(disputed, F.greatest(F.lit(0), _weeks_between(week, _week("opened")))).alias("lag"),
    ).agg(F.count(F.lit(1)).alias("n"))
    weeks = counts.groupBy("week_start", "age").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))), F.lit(0)).alias("disputed_so_far")
    )
    by_lag = counts.where(F.col("lag").isNotNull()).groupBy(F.col("lag").alias("age")).agg(F.sum("n").alias("at_lag"))
    # One row per week or lag reaches these windows.
    oldest_first = Window.orderBy(F.col("age").desc())
    older = F.sum("orders").over(oldest_first.rowsBetween(Window.unboundedPreceding, 0))
    grid = weeks.join(by_lag, "age", "full").withColumn("share", F.coalesce(F.col("at_lag") / older, F.lit(0.0)))
    to_come = F.coalesce(F.sum("share").over(oldest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    expected = F.col("disputed_so_far") + F.col("orders") * F.col("to_come")
    return grid.withColumn("to_come", to_come).where(F.col("week_start").isNotNull()).select(
        "week_start", "orders", "disputed_so_far", expected.alias("expected_disputed"), (expected / F.col("orders")).alias("expected_rate")
    )


CHARGEBACK_FORECAST_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), s AS ({DISPUTE_STATES_SQL}),
a AS (SELECT max(CAST(created_at AS DATE)) AS as_of FROM cur),
o AS (SELECT delivery_id, date_trunc('week', created_at) AS w FROM cur WHERE created_at IS NOT NULL),
d AS (SELECT delivery_id, date_trunc('week', min(opened_at)) AS dw FROM s, a
      WHERE CAST(opened_at AS DATE) <= as_of GROUP BY delivery_id),
x AS (SELECT o.w, date_diff('day', o.w, date_trunc('week', as_of)) // 7 AS age,
             greatest(0, date_diff('day', o.w, d.dw) // 7) AS lag, d.delivery_id IS NOT NULL AS disputed
      FROM a, o LEFT JOIN d ON d.delivery_id = o.delivery_id),
lags AS (SELECT unnest(range(0, (SELECT max(age) + 1 FROM x))) AS n),
share AS (SELECT n, count(*) FILTER (WHERE disputed AND lag = n) / count(*) AS share FROM lags JOIN x ON x.age >= n GROUP BY n),
w AS (SELECT w, age, count(*) AS orders, count(*) FILTER (WHERE disputed) AS so_far FROM x GROUP BY w, age)
SELECT CAST(w AS DATE) AS week_start, orders, so_far AS disputed_so_far,
       so_far + orders * coalesce((SELECT sum(share) FROM share WHERE n > age), 0) AS expected_disputed,
       (so_far + orders * coalesce((SELECT sum(share) FROM share WHERE n > age), 0)) / orders AS expected_rate
FROM w
"""
