"""Insights: second-level aggregates over the daily and segment tables.

Inputs here are already grouped (one row per date or per segment), so these operators
work on small tables; windows without a partition key run over at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.stats import pearson

DAILY_METRICS = [
    "deliveries",
    "chargebacks",
    "fraudulent",
    "cb_cost",
    "avg_score",
    "avg_gov",
    "chargeback_rate",
    "fraud_rate",
]


def _unpivot_daily(daily: DataFrame, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return daily.select("date", F.inline(pairs))


def period_over_period(daily: DataFrame, metrics: list[str] | None = None, days: int = 7) -> DataFrame:
    """Per metric: unweighted mean of daily values over the last ``days`` calendar days up
    to the latest date, the same over the window before, and the change. Missing dates are
    absent, not zero; a metric without values in either window has no row."""
    metrics = metrics or DAILY_METRICS
    dated = daily.where(F.col("date").isNotNull())
    latest = dated.agg(F.max("date").alias("latest"))
    long = _unpivot_daily(dated, metrics).crossJoin(F.broadcast(latest))
    d, lat = F.col("date"), F.col("latest")
    last = (d > F.date_sub(lat, days)) & (d <= lat)
    prior = (d > F.date_sub(lat, 2 * days)) & (d <= F.date_sub(lat, days))
    agg = long.groupBy("metric").agg(
        F.avg(F.when(last, F.col("value"))).alias("last_mean"),
        F.avg(F.when(prior, F.col("value"))).alias("prior_mean"),
    )
    return agg.where(F.col("last_mean").isNotNull() & F.col("prior_mean").isNotNull()).withColumn(
        "delta", F.col("last_mean") - F.col("prior_mean")
    )


def rate_trend(daily: DataFrame) -> DataFrame:
    """Chargeback and fraud rate: last 7 days against the 7 before (means of daily rates)."""
    return period_over_period(daily, ["chargeback_rate", "fraud_rate"])


def cost_trend(daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Chargeback cost of the last 7 daily rows, the 7 before (only with 14 or more rows),
    the change and the lifetime total. The null-date row sorts last, as the newest."""
    w = Window.orderBy(F.col("date").desc_nulls_first())
    ranked = daily.select("cb_cost", F.row_number().over(w).alias("rn"))
    agg = ranked.agg(
        F.sum(F.when(F.col("rn") <= 7, F.col("cb_cost"))).alias("last7_cost"),
        F.sum(F.when(F.col("rn").between(8, 14), F.col("cb_cost"))).alias("prior_sum"),
        F.count(F.lit(1)).alias("day_rows"),
    )
    prior = F.when(F.col("day_rows") >= 14, F.col("prior_sum"))
    return agg.crossJoin(F.broadcast(kpis.select("total_cb_cost"))).select(
        F.col("last7_cost").cast("double"),
        prior.cast("double").alias("prior7_cost"),
        (F.col("last7_cost") - prior).cast("double").alias("change"),
        F.coalesce(F.col("total_cb_cost"), F.lit(0.0)).alias("lifetime_cost"),
        F.col("day_rows").cast("bigint"),
    )


def score_fraud_correlation(daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Overall mean score and order value, and the correlation of daily mean score with the
    daily fraud rate (null-date row included)."""
    both = F.col("avg_score").isNotNull() & F.col("fraud_rate").isNotNull()
    agg = daily.agg(
        pearson("fraud_rate", "avg_score").alias("daily_correlation"),
        F.count(F.when(both, F.lit(1))).alias("days"),
    )
    return kpis.select("avg_risk_score", "avg_gov_dollars").crossJoin(agg).select(
        "avg_risk_score", "avg_gov_dollars", "daily_correlation", F.col("days").cast("bigint")
    )


def _extremes(rates: DataFrame, key: str, kpis: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Highest- and lowest-rate rows of a segment table; ties to the smaller key, null last."""
    extra = extra or []
    payload = F.struct(*[F.col(c) for c in [key, *extra, "fraud_rate"]])
    k = F.col(key)
    hi = F.min_by(payload, F.struct(-F.col("fraud_rate"), k.isNull(), k))
    lo = F.min_by(payload, F.struct(F.col("fraud_rate"), k.isNull(), k))
    agg = rates.agg(hi.alias("highest"), lo.alias("lowest"), F.count(F.lit(1)).alias("n"))
    rows = F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("v")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("v")),
    )
    out = agg.where(F.col("n") > 0).select(F.inline(rows))
    base = kpis.select(F.col("fraud_rate").alias("baseline_rate"))
    return out.crossJoin(F.broadcast(base)).select(
        "extreme", *[F.col(f"v.{c}").alias(c) for c in [key, *extra, "fraud_rate"]], "baseline_rate"
    )


def platform_extremes(by_platform: DataFrame, kpis: DataFrame) -> DataFrame:
    """Highest- and lowest-fraud platform against the overall fraud rate."""
    return _extremes(by_platform, "platform", kpis)


def value_bin_extremes(by_bin: DataFrame, kpis: DataFrame) -> DataFrame:
    """Highest- and lowest-fraud order-value bin against the overall fraud rate."""
    return _extremes(by_bin, "bin", kpis, ["bin_label"])


def address_insight(by_address: DataFrame, kpis: DataFrame) -> DataFrame:
    """The address count with the highest fraud rate, the baseline, and the unweighted mean
    rate over counts of two or more."""
    k = F.col("cx_unique_addresses")
    top = F.min_by(F.struct(k.alias("c"), F.col("fraud_rate").alias("r")), F.struct(-F.col("fraud_rate"), k.isNull(), k))
    agg = by_address.agg(
        top.alias("top"),
        F.avg(F.when(k >= 2, F.col("fraud_rate"))).alias("multi_address_mean"),
        F.count(F.lit(1)).alias("n"),
    )
    base = kpis.select(F.col("fraud_rate").alias("baseline_rate"))
    return agg.where(F.col("n") > 0).crossJoin(F.broadcast(base)).select(
        F.col("top.c").alias("top_count"),
        F.col("top.r").alias("top_rate"),
        "baseline_rate",
        "multi_address_mean",
    )


FAILED_CHARGE_TIERS = [("0", 0, True), (">=1", 1, False), (">=2", 2, False)]


def failed_charge_tiers(by_failed: DataFrame) -> DataFrame:
    """Unweighted mean fraud rate over buckets of failed charges: 0, >=1 and >=2 (tiers
    overlap; the null bucket matches none)."""
    k = F.col("fail_charges_1d")
    aggs = []
    for name, bound, exact in FAILED_CHARGE_TIERS:
        cond = (k == bound) if exact else (k >= bound)
        aggs.append(
            F.struct(
                F.lit(name).alias("tier"),
                F.avg(F.when(cond, F.col("fraud_rate"))).alias("mean_rate"),
                F.count(F.when(cond, F.lit(1))).alias("buckets"),
            )
        )
    return by_failed.agg(F.array(*aggs).alias("t")).select(F.inline("t")).where(F.col("buckets") > 0)


def _reference_sql():
    from riskframe.operators import binning, metrics

    p = metrics._P
    daily = f"daily AS ({metrics.DAILY_TRENDS_SQL.replace(p, '', 1)})"
    kpis = f"kpis AS ({metrics.OVERALL_KPIS_SQL.replace(p, '', 1)})"
    pop_rows = " UNION ALL ".join(
        f"SELECT date, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM daily WHERE date IS NOT NULL"
        for m in DAILY_METRICS
    )

    def pop(metric_filter: str) -> str:
        return f"""{p}, {daily},
long AS ({pop_rows}),
lat AS (SELECT max(date) AS latest FROM daily WHERE date IS NOT NULL),
agg AS (SELECT metric,
          avg(value) FILTER (WHERE date > latest - INTERVAL 7 DAY AND date <= latest) AS last_mean,
          avg(value) FILTER (WHERE date > latest - INTERVAL 14 DAY AND date <= latest - INTERVAL 7 DAY) AS prior_mean
        FROM long, lat {metric_filter} GROUP BY metric)
SELECT metric, last_mean, prior_mean, last_mean - prior_mean AS delta FROM agg
WHERE last_mean IS NOT NULL AND prior_mean IS NOT NULL
"""

    cost = f"""{p}, {daily}, {kpis},
r AS (SELECT cb_cost, row_number() OVER (ORDER BY date DESC NULLS FIRST) AS rn FROM daily),
a AS (SELECT sum(cb_cost) FILTER (WHERE rn <= 7) AS last7, sum(cb_cost) FILTER (WHERE rn BETWEEN 8 AND 14) AS prior_sum,
             count(*) AS day_rows FROM r)
SELECT CAST(last7 AS DOUBLE) AS last7_cost,
       CAST(CASE WHEN day_rows >= 14 THEN prior_sum END AS DOUBLE) AS prior7_cost,
       CAST(last7 - CASE WHEN day_rows >= 14 THEN prior_sum END AS DOUBLE) AS change,
       coalesce(kpis.total_cb_cost, 0.0) AS lifetime_cost, CAST(day_rows AS BIGINT) AS day_rows
FROM a, kpis
"""
    corr = f"""{p}, {daily}, {kpis},
c AS (SELECT CASE WHEN var_pop(avg_score) FILTER (WHERE avg_score IS NOT NULL) > 0
                   AND var_pop(fraud_rate) FILTER (WHERE avg_score IS NOT NULL) > 0
                  THEN corr(fraud_rate, avg_score) END AS daily_correlation,
             count(avg_score) AS days FROM daily)
SELECT avg_risk_score, avg_gov_dollars, daily_correlation, CAST(days AS BIGINT) AS days FROM kpis, c
"""

    def seg(sql: str) -> str:
        return sql.replace(p, "", 1)

    platform = f"""{p}, {kpis}, rates AS ({seg(metrics.RATE_BY_PLATFORM_SQL)}),
h AS (SELECT 'highest' AS extreme, platform, fraud_rate FROM rates
      ORDER BY fraud_rate DESC, platform IS NULL, platform LIMIT 1),
l AS (SELECT 'lowest' AS extreme, platform, fraud_rate FROM rates
      ORDER BY fraud_rate ASC, platform IS NULL, platform LIMIT 1)
SELECT extreme, platform, x.fraud_rate, kpis.fraud_rate AS baseline_rate
FROM (SELECT * FROM h UNION ALL SELECT * FROM l) x, kpis
"""
    address = f"""{p}, {kpis}, rates AS ({seg(metrics.RATE_BY_ADDRESS_COUNT_SQL)}),
t AS (SELECT cx_unique_addresses AS top_count, fraud_rate AS top_rate FROM rates
      ORDER BY fraud_rate DESC, cx_unique_addresses IS NULL, cx_unique_addresses LIMIT 1),
m AS (SELECT avg(fraud_rate) FILTER (WHERE cx_unique_addresses >= 2) AS multi_address_mean FROM rates)
SELECT top_count, top_rate, kpis.fraud_rate AS baseline_rate, multi_address_mean FROM t, kpis, m
"""
    failed = f"""{p}, rates AS ({seg(metrics.RATE_BY_FAILED_CHARGES_SQL)}),
t AS (SELECT '0' AS tier, avg(fraud_rate) FILTER (WHERE fail_charges_1d = 0) AS mean_rate,
             count(*) FILTER (WHERE fail_charges_1d = 0) AS buckets FROM rates
      UNION ALL SELECT '>=1', avg(fraud_rate) FILTER (WHERE fail_charges_1d >= 1),
             count(*) FILTER (WHERE fail_charges_1d >= 1) FROM rates
      UNION ALL SELECT '>=2', avg(fraud_rate) FILTER (WHERE fail_charges_1d >= 2),
             count(*) FILTER (WHERE fail_charges_1d >= 2) FROM rates)
SELECT tier, mean_rate, buckets FROM t WHERE buckets > 0
"""
    bins_body = binning.RATE_BY_VALUE_DECILE_SQL.replace(binning._P, "", 1).lstrip().lstrip(",")
    value = f"""{p}, {kpis}, {bins_body.split("SELECT g.bin", 1)[0].rstrip()},
rates AS (SELECT g.bin{bins_body.split("SELECT g.bin", 1)[1]}),
h AS (SELECT 'highest' AS extreme, bin, bin_label, fraud_rate FROM rates
      ORDER BY fraud_rate DESC, bin IS NULL, bin LIMIT 1),
l AS (SELECT 'lowest' AS extreme, bin, bin_label, fraud_rate FROM rates
      ORDER BY fraud_rate ASC, bin IS NULL, bin LIMIT 1)
SELECT extreme, bin, bin_label, x.fraud_rate, kpis.fraud_rate AS baseline_rate
FROM (SELECT * FROM h UNION ALL SELECT * FROM l) x, kpis
"""
    return {
        "period_over_period": pop(""),
        "rate_trend": pop("WHERE metric IN ('chargeback_rate', 'fraud_rate')"),
        "cost_trend": cost,
        "score_fraud_correlation": corr,
        "platform_extremes": platform,
        "address_insight": address,
        "failed_charge_tiers": failed,
        "value_bin_extremes": value,
    }


_REF = _reference_sql()
PERIOD_OVER_PERIOD_SQL = _REF["period_over_period"]
RATE_TREND_SQL = _REF["rate_trend"]
COST_TREND_SQL = _REF["cost_trend"]
SCORE_FRAUD_CORRELATION_SQL = _REF["score_fraud_correlation"]
PLATFORM_EXTREMES_SQL = _REF["platform_extremes"]
ADDRESS_INSIGHT_SQL = _REF["address_insight"]
FAILED_CHARGE_TIERS_SQL = _REF["failed_charge_tiers"]
VALUE_BIN_EXTREMES_SQL = _REF["value_bin_extremes"]
