"""The risk rules replayed week by week with only what was known before each week.

Orders and disputes reach the log late and change afterwards. Each order therefore gets
spans of weeks in which its known values and labels stay the same. Counts are taken per span
before they are spread over its weeks, so their cost follows the changes; only the lifetime
address counts, which a late order can shift for all later ones, look at every known order
of every week.

Weeks are numbered from Monday 1970-01-05.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators import rules
from riskframe.operators.disputes import dispute_states
from riskframe.operators.joins import broadcast_lookup, salted_lookup, skewed_lookup
from riskframe.operators.order_log import latest_orders
from riskframe.operators.timeline import by_size, chunked_running_sums, gathered
from riskframe.session import cut_lineage

_MONDAY = "1970-01-05"
ANY = "any"


def _week_no(ts: str) -> Column:
    return F.floor(F.datediff(F.to_date(ts), F.lit(_MONDAY).cast("date")) / 7).cast("int")


def known_spans(log: DataFrame, disputes: DataFrame, first: int, last: int) -> DataFrame:
    """Per order and span of weeks (``since`` to ``until``, end exclusive, within ``first`` to
    ``last``): the order's values, received_chargeback and is_fraudulent_chargeback as known
    at the start of these weeks."""
    # The latest version known at a week's start is the latest of the last week that brought
    # any, so one version for each delivery and week is enough; disputes likewise.
    arrived = log.where(F.col("ingested_at").isNotNull())
    arrived = arrived.withColumn("delivery_id", F.struct("delivery_id", (_week_no("ingested_at") + 1).alias("week")))
    versions = latest_orders(arrived).select(
        "delivery_id.*", F.struct("created_at", "consumer_id", "platform", "device_id", "address_id", "gov", "risk_score").alias("order")
    )
    updated = disputes.where(F.col("updated_at").isNotNull())
    updated = updated.withColumn("dispute_id", F.struct("dispute_id", (_week_no("updated_at") + 1).alias("week")))
    states = dispute_states(updated).select("dispute_id.*", "delivery_id", "is_fraud")
    replaced = F.lead("week").over(Window.partitionBy("dispute_id").orderBy("week"))
    steps = F.array(
        F.struct("week", F.lit(1).alias("disputes"), F.col("is_fraud").alias("frauds")),
        F.struct(F.col("replaced").alias("week"), F.lit(-1).alias("disputes"), (-F.col("is_fraud")).alias("frauds")),
    )
    changes = states.withColumn("replaced", replaced).select("delivery_id", F.inline(steps)).where(F.col("week").isNotNull())
    changes = changes.groupBy("delivery_id", "week").agg(F.sum("disputes").alias("disputes"), F.sum("frauds").alias("frauds"))
    by_week = Window.partitionBy("delivery_id").orderBy("week")
    spans = versions.join(changes, ["delivery_id", "week"], "full").select(
        "delivery_id",
        F.greatest("week", F.lit(first)).alias("since"),
        F.least(F.coalesce(F.lead("week").over(by_week), F.lit(last + 1)), F.lit(last + 1)).alias("until"),
        F.last("order", ignorenulls=True).over(by_week).alias("order"),
        (F.coalesce(F.sum("disputes").over(by_week), F.lit(0)) > 0).cast("int").alias("received_chargeback"),
        (F.coalesce(F.sum("frauds").over(by_week), F.lit(0)) > 0).cast("int").alias("is_fraudulent_chargeback"),
    )
    spans = spans.where(F.col("order").isNotNull() & (F.col("since") < F.col("until")))
    return spans.select("delivery_id", "since", "until", "order.*", "received_chargeback", "is_fraudulent_chargeback")


def _each_week(spans: DataFrame) -> DataFrame:
    return spans.withColumn("week", F.explode(F.sequence("since", F.col("until") - 1))).drop("since", "until")


def _known_rates(spans: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Known orders, disputed and fraudulent ones per week and ``keys``."""
    counts = spans.groupBy("since", "until", *[c.alias(n) for n, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("known"), F.sum("received_chargeback").alias("disputed"), F.sum("is_fraudulent_chargeback").alias("fraud")
    )
    return _each_week(counts).groupBy("week", *keys).agg(*[F.sum(c).alias(c) for c in ("known", "disputed", "fraud")])


def _known_quantile(spans: DataFrame, value: Column, share: float, name: str) -> DataFrame:
    """The exact quantile of a value over the known orders of each week."""
    counts = spans.groupBy("since", "until", value.cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return _each_week(counts).groupBy("week").agg(F.percentile("value", share, F.col("n")).alias(name))


def _known_address_cut(spans: DataFrame) -> DataFrame:
    """The 0.9 quantile of lifetime address counts over the known orders of each week.

    Orders are shuffled by consumer before they are spread over the weeks, and only the number
    of orders for each week and count leaves the tasks."""
    timed = spans.where(F.col("created_at").isNotNull()).select("delivery_id", "since", "until", "created_at", "consumer_id", "address_id")
    (whole,), large, count = by_size(["consumer_id"], timed)
    weeks = _each_week(gathered(whole, ["consumer_id"], count))
    order = [F.col("created_at"), F.col("delivery_id")]
    use = F.row_number().over(Window.partitionBy("consumer_id", "week", "address_id").orderBy(*order))
    new = F.when(F.col("address_id").isNotNull() & (F.col("use") == 1), 1)
    upto = Window.partitionBy("consumer_id", "week").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = weeks.withColumn("use", use).select("week", F.count(new).over(upto).alias("addresses"))
    if large:
        used = chunked_running_sums(_each_week(large[0]), ["week", "consumer_id", "address_id"], order, {"use": F.lit(1)}, "created_at")
        new = (F.col("address_id").isNotNull() & (F.col("use") == 1)).cast("int")
        counted = chunked_running_sums(used, ["week", "consumer_id"], order, {"addresses": new}, "created_at")
        seen = seen.unionByName(counted.select("week", "addresses"))
    counts = seen.groupBy("week", F.col("addresses").cast("double").alias("addresses")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("week").agg(F.percentile("addresses", 0.9, F.col("n")).alias("p90_addresses"))


def _risky_devices(spans: DataFrame, tested: DataFrame, weekly: DataFrame) -> DataFrame:
    """``device_week`` of the devices that the device rule flags in a week with tested orders.

    A device has at most one row for each week in the running counts."""
    steps = F.array(
        F.struct(F.col("since").alias("week"), F.lit(1).alias("n"), F.col("received_chargeback").alias("bad")),
        F.struct(F.col("until").alias("week"), F.lit(-1).alias("n"), (-F.col("received_chargeback")).alias("bad")),
    )
    changes = spans.where(F.col("device_id").isNotNull()).select("device_id", F.inline(steps), F.lit(0).alias("asked"))
    asked = tested.where(F.col("device_id").isNotNull()).select("device_id", "week", F.lit(0).alias("n"), F.lit(0).alias("bad"), F.lit(1).alias("asked"))
    by_week = changes.unionByName(asked).groupBy("device_id", "week").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.max("asked").alias("asked"))
    upto = Window.partitionBy("device_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    known = by_week.select("device_id", "week", "asked", F.sum("n").over(upto).alias("n"), F.sum("bad").over(upto).alias("device_prior_chargebacks"))
    known = known.where((F.col("asked") == 1) & (F.col("n") > 0)).withColumn("device_pct_chargeback", F.col("device_prior_chargebacks") / F.col("n"))
    return known.join(F.broadcast(weekly.select("week", "cut")), "week").where(rules.risky_device_flag()).select(_device_week())


def _device_week() -> Column:
    return F.concat_ws(":", "device_id", "week").alias("device_week")


def rule_backtest_weekly(log: DataFrame, disputes: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per week with known and tested orders, and per rule or ``any`` of them: the week's
    orders, fraudulent ones, flagged ones and both; and in cents the dispute cost of flagged
    fraud and the value of other flagged orders.

    Rates, quantiles and device histories are those known before the week; the tested
    orders' own values and labels come from ``enriched``, which should be stored."""
    tested = enriched.where(F.col("created_at").isNotNull()).withColumn("week", _week_no("created_at"))
    first, last = tested.agg(F.min("week"), F.max("week")).first()
    spans = cut_lineage(known_spans(log, disputes, first or 0, last or 0))
    weekly = _known_rates(spans, {}).select(
        "week",
        (F.col("fraud") / F.col("known")).alias("baseline_rate"),
        F.greatest(F.lit(0.01), 2 * (F.col("disputed") / F.col("known"))).alias("cut"),
    )
    for part in (
        _known_address_cut(spans),
        _known_quantile(spans, F.col("risk_score"), 0.9, "p90_score"),
        _known_quantile(spans, F.coalesce("gov", F.lit(0)), 0.8, "p80_gov"),
    ):
        weekly = weekly.join(part, "week", "left")
    weekly = cut_lineage(weekly)  # one row for each week
    timed = spans.where(F.col("created_at").isNotNull())
    cells = _known_rates(timed, {"_dow": F.weekday("created_at"), "_hour": F.hour("created_at")})
    platforms = _known_rates(spans, {"platform": F.col("platform")})
    rate = F.col("fraud") / F.col("known")

    on_devices = cut_lineage(tested.where(F.col("device_id").isNotNull()).select("delivery_id", _device_week()))
    devices = cut_lineage(_risky_devices(spans, tested, weekly))
    risky = skewed_lookup(on_devices, devices, "device_week").select("delivery_id", F.lit(True).alias("on_risky_device"))
    rows = tested.join(F.broadcast(weekly), "week").join(risky, "delivery_id", "left")
    rows = rows.withColumns({"_dow": F.weekday("created_at"), "_hour": F.hour("created_at")})
    rows = broadcast_lookup(rows, cells.select("week", "_dow", "_hour", rate.alias("cell_rate")), ["week", "_dow", "_hour"])
    rows = salted_lookup(rows, platforms.select("week", "platform", rate.alias("platform_rate")), ["week", "platform"], "delivery_id")
    flags = {
        "hot_window": F.coalesce(F.col("cell_rate") > F.col("baseline_rate"), F.lit(False)),
        "failed_payment": rules.failed_payment_flag(F.col("fail_charges_1hr"), F.col("fail_charges_1d")),
        "address_velocity": rules.address_velocity_flag(),
        "risky_device": F.coalesce("on_risky_device", F.lit(False)),
        "high_score": rules.high_score_flag(),
        "high_value": rules.high_value_flag(),
        "risky_platform": F.coalesce(F.col("platform_rate") > F.col("baseline_rate"), F.lit(False)),
    }
    bad = F.col("is_fraudulent_chargeback") == 1
    rows = rows.select("week", bad.alias("bad"), "chargeback_cost", "gov", *[c.alias(n) for n, c in flags.items()])
    rows = rows.withColumn(ANY, F.greatest(*flags))
    figures = [
        F.struct(
            F.lit(k).alias("rule_key"), F.count(F.lit(1)).alias("orders"), F.count_if("bad").alias("fraudulent"),
            F.count_if(k).alias("flagged"), F.count_if(F.col(k) & F.col("bad")).alias("caught"),
            F.coalesce(F.sum(F.when(F.col(k) & F.col("bad"), F.col("chargeback_cost"))), F.lit(0)).cast("bigint").alias("money_saved"),
            F.coalesce(F.sum(F.when(F.col(k) & ~F.col("bad"), F.col("gov"))), F.lit(0)).cast("bigint").alias("revenue_lost"),
        )
        for k in [*rules.RULE_KEYS, ANY]
    ]
    start = F.date_add(F.lit(_MONDAY).cast("date"), F.col("week") * 7)
    return rows.groupBy("week").agg(F.array(*figures).alias("f")).select(start.alias("week_start"), F.inline("f"))


def _reference_sql() -> str:
    """Every week's snapshot of log and disputes, taken anew (DuckDB)."""
    from riskframe.operators.disputes import _NORM_SQL
    from riskframe.operators.features import HISTORY_FEATURES_BUILD_SQL
    from riskframe.operators.order_log import TIE_BREAK

    figures = " UNION ALL ".join(
        f"""SELECT w, '{k}' AS rule_key, count(*) AS orders, count(*) FILTER (WHERE bad) AS fraudulent, count(*) FILTER (WHERE {f}) AS flagged,
        count(*) FILTER (WHERE {f} AND bad) AS caught,
        CAST(coalesce(sum(chargeback_cost) FILTER (WHERE {f} AND bad), 0) AS BIGINT) AS money_saved,
        CAST(coalesce(sum(gov) FILTER (WHERE {f} AND NOT bad), 0) AS BIGINT) AS revenue_lost FROM f GROUP BY w"""
        for k, f in [*[(k, k) for k in rules.RULE_KEYS], (ANY, "(" + " OR ".join(rules.RULE_KEYS) + ")")]
    )
    return f"""
WITH h AS MATERIALIZED ({HISTORY_FEATURES_BUILD_SQL}),
t AS (SELECT *, CAST(date_trunc('week', created_at) AS DATE) AS w FROM h WHERE created_at IS NOT NULL),
weeks AS (SELECT DISTINCT w FROM t),
k AS (SELECT * FROM (SELECT w, l.*, row_number() OVER (PARTITION BY w, delivery_id ORDER BY ingested_at DESC,
        {", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK)}) AS rn FROM weeks JOIN order_log l ON l.ingested_at < w) WHERE rn = 1),
d AS (SELECT * FROM (SELECT w, d.*, row_number() OVER (PARTITION BY w, dispute_id ORDER BY updated_at DESC,
        CASE status WHEN 'lost' THEN 3 WHEN 'won' THEN 2 WHEN 'under_review' THEN 1 WHEN 'needs_response' THEN 0 ELSE -1 END DESC,
        amount DESC NULLS LAST, fee DESC NULLS LAST, opened_at DESC NULLS LAST, delivery_id DESC NULLS LAST, reason DESC NULLS LAST) AS rn
      FROM weeks JOIN disputes d ON d.updated_at < w) WHERE rn = 1),
lab AS (SELECT w, delivery_id, max(CASE WHEN {_NORM_SQL} IN ('fraudulent', 'unrecognized', 'general') THEN 1 ELSE 0 END) AS fraud FROM d GROUP BY ALL),
known AS (SELECT k.*, CASE WHEN lab.w IS NULL THEN 0 ELSE 1 END AS cb, coalesce(lab.fraud, 0) AS fraud,
          CASE WHEN k.created_at IS NOT NULL THEN (SELECT count(DISTINCT p.address_id) FROM k p WHERE p.w = k.w AND p.consumer_id = k.consumer_id
             AND (p.created_at < k.created_at OR (p.created_at = k.created_at AND p.delivery_id <= k.delivery_id))) END AS addresses
          FROM k LEFT JOIN lab ON lab.w = k.w AND lab.delivery_id = k.delivery_id),
g AS (SELECT w, avg(fraud) AS base, greatest(0.01, 2 * avg(cb)) AS cut, quantile_cont(addresses, 0.9) AS p90a,
             quantile_cont(risk_score, 0.9) AS p90s, quantile_cont(coalesce(gov, 0), 0.8) AS p80g FROM known GROUP BY w),
cell AS (SELECT w, isodow(created_at) AS dw, hour(created_at) AS hr, avg(fraud) AS r FROM known WHERE created_at IS NOT NULL GROUP BY ALL),
plat AS (SELECT w, platform, avg(fraud) AS r FROM known GROUP BY ALL),
dev AS (SELECT w, device_id, sum(cb) AS n, avg(cb) AS r FROM known WHERE device_id IS NOT NULL GROUP BY ALL),
f AS (SELECT t.w, t.is_fraudulent_chargeback = 1 AS bad, t.chargeback_cost, t.gov, coalesce(cell.r > base, false) AS hot_window,
        coalesce(fail_charges_1hr >= 1, false) OR coalesce(fail_charges_1d >= 2, false) AS failed_payment,
        coalesce(unique_address_past_1day >= 2, false) OR coalesce(unique_address_past_7day >= 3, false)
          OR coalesce(cx_unique_addresses > p90a, false) AS address_velocity,
        coalesce(dev.r >= cut, false) OR coalesce(dev.n >= 2, false) AS risky_device,
        coalesce(risk_score > p90s, false) AS high_score, coalesce(coalesce(t.gov, 0) > p80g, false) AS high_value,
        coalesce(plat.r > base, false) AS risky_platform
      FROM t JOIN g ON g.w = t.w LEFT JOIN cell ON cell.w = t.w AND dw = isodow(t.created_at) AND hr = hour(t.created_at)
      LEFT JOIN plat ON plat.w = t.w AND plat.platform IS NOT DISTINCT FROM t.platform
      LEFT JOIN dev ON dev.w = t.w AND dev.device_id = t.device_id)
SELECT w AS week_start, * EXCLUDE (w) FROM ({figures})
"""


RULE_BACKTEST_WEEKLY_SQL = _reference_sql()
