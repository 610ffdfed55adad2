"""Card-testing bursts: failed charges on one card in sessions split by gaps of more than
ten minutes.

Sessions are cut along each card's timeline with the chunked helpers of ``timeline``, so
a card hammered by a bot is processed hour by hour rather than in one task: one pass finds
each attempt's next attempt time, a second numbers sessions by counting the session ends
before each attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import trim_text
from riskframe.operators.timeline import keyed_running_sums

GAP_MINUTES = 10
MIN_ATTEMPTS = 3


def card_sessions(failures: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Failed charges with a non-null card, each with ``session``: its session number on
    the card (from 0)."""
    rows = failures.where(F.col("card_id").isNotNull()).select(
        "attempt_id", "card_id", "consumer_id", F.col("attempted_at").cast("timestamp_ntz").alias("attempted_at"),
        "decline_code",
    ).withColumn("_row", F.monotonically_increasing_id())
    order = [F.col("attempted_at"), F.col("attempt_id"), F.col("_row")]
    with_next = keyed_running_sums(rows, ["card_id"], order, {"_one": F.lit(1)}, "attempted_at",
                                   next_of="attempted_at", row_id="_row").drop("_one")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    ends = F.when(
        F.col("_next_attempted_at").isNull() | (F.col("_next_attempted_at") > F.col("attempted_at") + gap), 1
    ).otherwise(0)
    numbered = keyed_running_sums(with_next.withColumn("_end", ends), ["card_id"], order, {"_ends": F.col("_end")},
                                  "attempted_at", row_id="_row")
    return numbered.withColumn("session", F.col("_ends") - F.col("_end")).drop(
        "_ends", "_end", "_next_attempted_at", "_row")


def card_testing_bursts(failures: DataFrame, gap_minutes: int = GAP_MINUTES, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """One row per session of at least ``min_attempts`` distinct attempts: card, first and
    last attempt time, attempts, distinct consumers and distinct decline codes."""
    s = card_sessions(failures, gap_minutes)
    agg = s.groupBy("card_id", "session").agg(
        F.min("attempted_at").alias("burst_start"),
        F.max("attempted_at").alias("burst_end"),
        F.count_distinct("attempt_id", "attempted_at").alias("attempts"),
        F.count_distinct("consumer_id").alias("consumers"),
        F.count_distinct(F.lower(trim_text("decline_code"))).alias("decline_codes"),
    )
    return agg.where(F.col("attempts") >= min_attempts).drop("session")


CARD_TESTING_BURSTS_SQL = r"""
WITH r AS (SELECT *, lower(regexp_replace(decline_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS code
           FROM failed_charges WHERE card_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(attempted_at) OVER (PARTITION BY card_id ORDER BY attempted_at) IS NULL
                      OR attempted_at > lag(attempted_at) OVER (PARTITION BY card_id ORDER BY attempted_at) + INTERVAL 10 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM r),
s AS (SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY attempted_at, starts DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT card_id, min(attempted_at) AS burst_start, max(attempted_at) AS burst_end,
       count(DISTINCT (attempt_id, attempted_at)) AS attempts, count(DISTINCT consumer_id) AS consumers,
       count(DISTINCT code) AS decline_codes
FROM s GROUP BY card_id, session HAVING count(DISTINCT (attempt_id, attempted_at)) >= 3
"""
