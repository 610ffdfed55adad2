"""Which risk rules to switch on together, under a daily limit of reviews.

Orders are first counted by date and by the combination of rules that flag them: at most 128
rows a date, however many orders there are. All 128 rule sets are then judged on these
counts, so the choice is the best one and not an approximation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.operators.rules import RISK_RULE_FLAGS_SQL, RULE_KEYS

LIMITS_PCT = (5, 10, 20, 30, 50)


def rule_set_selection(flags: DataFrame, limits_pct=LIMITS_PCT) -> DataFrame:
    """Per limit: daily_limit (reviews a day), and the rule set that reviews no more orders on
    any date and saves the most chargeback cost: rules (keys joined by commas), reviewed,
    caught (fraudulent orders among them) and money_saved in cents.

    ``flags`` holds the seven flags, created_at, is_fraudulent_chargeback and
    chargeback_cost; orders without a time are left out. Ties go to fewer reviews, then to
    fewer rules, then by name. A set reviews an order that any of its rules flags."""
    spark = flags.sparkSession
    keys = sorted(RULE_KEYS)
    bits = sum((F.coalesce(F.col(k), F.lit(False)).cast("int") * (1 << i) for i, k in enumerate(keys)), F.lit(0))
    fraud = F.col("is_fraudulent_chargeback") == 1
    combos = flags.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date"), bits.alias("bits")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(fraud, 1)).alias("caught"),
        F.coalesce(F.sum(F.when(fraud, F.col("chargeback_cost"))), F.lit(0)).alias("saved"),
    )
    sets = [(n, n.bit_count(), ",".join(k for i, k in enumerate(keys) if n >> i & 1)) for n in range(1 << len(keys))]
    sets = F.broadcast(spark.createDataFrame(sets, "chosen int, size int, rules string"))
    hit = F.col("bits").bitwiseAND(F.col("chosen")) != 0

    def over_hits(column: str):
        return F.coalesce(F.sum(F.when(hit, F.col(column))), F.lit(0)).cast("bigint").alias(column)

    by_date = combos.crossJoin(sets).groupBy("chosen", "size", "rules", "date").agg(
        F.sum("orders").alias("all_orders"), over_hits("orders"), over_hits("caught"), over_hits("saved")
    )
    per_set = by_date.groupBy("chosen", "size", "rules").agg(
        F.sum("all_orders").alias("all_orders"), F.count(F.lit(1)).alias("dates"), F.max("orders").alias("busiest"),
        F.sum("orders").alias("reviewed"), F.sum("caught").alias("caught"), F.sum("saved").alias("money_saved"),
    )
    # Without orders, only the sets themselves are left.
    per_set = sets.select("chosen", "size", "rules").join(per_set.drop("size", "rules"), "chosen", "left").fillna(0)
    limits = F.explode(F.array(*[F.lit(int(p)) for p in limits_pct])).alias("limit_pct")
    daily = F.coalesce(F.floor(F.try_divide(F.col("limit_pct") * F.col("all_orders"), 100 * F.col("dates"))), F.lit(0))
    allowed = per_set.select(limits, "*").withColumn("daily_limit", daily.cast("bigint")).where(F.col("busiest") <= F.col("daily_limit"))
    # At most 128 rows for each limit.
    best = W.partitionBy("limit_pct").orderBy(F.desc("money_saved"), "reviewed", "size", "rules")
    return allowed.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        "limit_pct", "daily_limit", "rules", "reviewed", "caught", "money_saved"
    )


def _reference_sql() -> str:
    from riskframe.operators.disputes import CHARGEBACK_LABELS_SQL
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    keys = sorted(RULE_KEYS)
    mask = " + ".join(f"CAST({k} AS INTEGER) * {1 << i}" for i, k in enumerate(keys))
    names = ", ".join(f"CASE WHEN s & {1 << i} > 0 THEN '{k}' END" for i, k in enumerate(keys))
    return f"""
WITH flags AS ({RISK_RULE_FLAGS_SQL}), lab AS ({CHARGEBACK_LABELS_SQL}), cur AS ({CURRENT_ORDERS_SQL}),
o AS (SELECT CAST(created_at AS DATE) AS date, {mask} AS mask, is_fraudulent_chargeback AS fraud, coalesce(chargeback_cost, 0) AS cost
      FROM flags JOIN lab USING (delivery_id) JOIN cur USING (delivery_id) WHERE created_at IS NOT NULL),
sets AS (SELECT CAST(range AS INTEGER) AS s, bit_count(range) AS size, concat_ws(',', {names}) AS rules FROM range(128) t(range)),
days AS (SELECT s, date, count(*) FILTER (WHERE mask & s > 0) AS n FROM o, sets GROUP BY s, date),
per_set AS (SELECT s, size, rules, count(*) FILTER (WHERE mask & s > 0) AS reviewed,
              count(*) FILTER (WHERE mask & s > 0 AND fraud = 1) AS caught,
              CAST(coalesce(sum(cost) FILTER (WHERE mask & s > 0 AND fraud = 1), 0) AS BIGINT) AS money_saved FROM o, sets GROUP BY ALL),
limits AS (SELECT p AS limit_pct, CAST(p * count(*) // (100 * count(DISTINCT date)) AS BIGINT) AS daily_limit
           FROM o, unnest([{", ".join(map(str, LIMITS_PCT))}]) t(p) GROUP BY p)
SELECT CAST(limit_pct AS INTEGER) AS limit_pct, daily_limit, rules, reviewed, caught, money_saved
FROM limits JOIN per_set ON (SELECT max(n) FROM days WHERE days.s = per_set.s) <= daily_limit
QUALIFY row_number() OVER (PARTITION BY limit_pct ORDER BY money_saved DESC, reviewed, size, rules) = 1
"""


RULE_SET_SELECTION_SQL = _reference_sql()
