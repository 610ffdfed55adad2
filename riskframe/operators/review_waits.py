"""How long flagged orders wait for review, first come first served.

With reviews of equal length s, the order that has k others before it starts at the latest of
t(j) + (k - j) * s over itself and everyone before, where t(j) is the arrival of the order with
j before it. That is a running maximum, which is taken within each hour and carried over from
hour to hour, so the one long queue is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.functions.calendar import microseconds
from riskframe.session import cut_lineage

LOADS_PCT = (50, 70, 90)
HOUR = 3_600_000_000
MINUTE = 60_000_000


def review_starts(queued: DataFrame, review: dict[int, int]) -> DataFrame:
    """Per queued order and load_pct: ``at``, its arrival, and ``waits`` until its review starts,
    both in microseconds. ``queued`` holds ``at``; ``review`` is each load's length of a review."""
    loads = F.array(*[F.struct(F.lit(pct).alias("load_pct"), F.lit(s).cast("bigint").alias("review")) for pct, s in review.items()])
    rows = queued.select("at", (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("chunk"), F.inline(loads))
    in_chunk = W.partitionBy("load_pct", "chunk").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("ahead", F.count(F.lit(1)).over(in_chunk) - 1)
    rows = rows.withColumn("free", F.max(F.col("at") - F.col("ahead") * F.col("review")).over(in_chunk))

    # One row an hour and load: how many came in earlier hours, and when they are all reviewed.
    chunks = rows.groupBy("load_pct", "chunk", "review").agg(F.count(F.lit(1)).alias("n"), F.max("free").alias("free"))
    earlier = W.partitionBy("load_pct").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    chunks = chunks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) * F.col("review"))
    chunks = chunks.withColumn("done", F.max(F.col("free") - F.col("before")).over(earlier) + F.col("before"))
    rows = rows.join(chunks.select("load_pct", "chunk", "done"), ["load_pct", "chunk"])
    start = F.greatest("free", "done") + F.col("ahead") * F.col("review")
    return rows.select("load_pct", "at", (start - F.col("at")).alias("waits"))


def review_queue_wait(flags: DataFrame, loads_pct=LOADS_PCT) -> DataFrame:
    """Per load and hour of the day: orders queued, their mean and longest wait in minutes, and
    the share that waits at most an hour.

    ``flags`` holds created_at and rules_hit. Orders that any rule flags queue when they are
    placed; those without a time are left out. A load of 70 means that reviewers are busy 70%
    of the time from the first flagged order to the last, which sets the length of a review."""
    queued = cut_lineage(
        flags.where(F.col("created_at").isNotNull() & (F.col("rules_hit") >= 1)).select(microseconds("created_at").alias("at"))
    )
    n, first, last = queued.agg(F.count(F.lit(1)), F.min("at"), F.max("at")).first()
    review = {pct: pct * (last - first) // (100 * n) if n else 0 for pct in loads_pct}
    hour = F.floor(F.pmod("at", F.lit(24 * HOUR)) / HOUR).cast("int")
    return review_starts(queued, review).groupBy("load_pct", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("queued"),
        (F.avg("waits") / MINUTE).alias("avg_wait_minutes"),
        (F.max("waits") / MINUTE).alias("max_wait_minutes"),
        F.avg((F.col("waits") <= 60 * MINUTE).cast("int")).alias("within_hour_share"),
    )


def _reference_sql() -> str:
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL
    from riskframe.operators.rules import RISK_RULE_FLAGS_SQL

    return f"""
WITH flags AS ({RISK_RULE_FLAGS_SQL}), cur AS ({CURRENT_ORDERS_SQL}),
q AS (SELECT epoch_us(created_at) AS t, row_number() OVER (ORDER BY created_at) - 1 AS k
      FROM flags JOIN cur USING (delivery_id) WHERE rules_hit >= 1 AND created_at IS NOT NULL),
loads AS (SELECT load_pct, CAST(load_pct AS HUGEINT) * (SELECT max(t) - min(t) FROM q) // (100 * (SELECT count(*) FROM q)) AS s
          FROM (VALUES (50), (70), (90)) v(load_pct)),
waits AS (SELECT load_pct, t, max(t - k * s) OVER (PARTITION BY load_pct ORDER BY k) + k * s - t AS waits FROM q, loads)
SELECT CAST(load_pct AS INTEGER) AS load_pct, CAST(t // 3600000000 % 24 AS INTEGER) AS hour, count(*) AS queued,
       avg(waits) / 60000000 AS avg_wait_minutes, CAST(max(waits) AS DOUBLE) / 60000000 AS max_wait_minutes,
       avg(CASE WHEN waits <= 3600000000 THEN 1 ELSE 0 END) AS within_hour_share
FROM waits GROUP BY 1, 2
"""


REVIEW_QUEUE_WAIT_SQL = _reference_sql()
