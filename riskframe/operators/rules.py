"""The seven risk rules, each a boolean flag per current order, and their playbooks.

Global baselines and cut-offs are one-row aggregates joined by a one-row broadcast.
Per-cell and per-platform rates are small lookups (see ``joins``). A null comparison
never flags an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import broadcast_lookup, salted_lookup
from riskframe.session import store_rows

RULE_KEYS = [
    "hot_window",
    "failed_payment",
    "address_velocity",
    "risky_device",
    "high_score",
    "high_value",
    "risky_platform",
]

# Rules that send an order to step-up authentication rather than to review alone.
STEP_UP_RULES = ["failed_payment", "risky_device", "high_score"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _cells(df: DataFrame) -> DataFrame:
    return df.withColumns({"_dow": F.weekday("created_at"), "_hour": F.hour("created_at")})


def hot_window_rates(labeled: DataFrame) -> DataFrame:
    """Mean fraud label per (weekday, hour) cell: at most 168 rows."""
    return (
        _cells(labeled)
        .where(F.col("created_at").isNotNull())
        .groupBy("_dow", "_hour")
        .agg(F.avg("is_fraudulent_chargeback").alias("cell_rate"))
    )


def flag_hot_windows(labeled: DataFrame) -> DataFrame:
    """Orders in a weekday-hour cell whose fraud rate is above the overall rate."""
    base = labeled.agg(F.avg("is_fraudulent_chargeback").alias("baseline_rate"))
    joined = broadcast_lookup(_cells(labeled), hot_window_rates(labeled), ["_dow", "_hour"])
    joined = joined.crossJoin(F.broadcast(base))
    return joined.select(
        "delivery_id", "cell_rate", "baseline_rate", _true(F.col("cell_rate") > F.col("baseline_rate")).alias("flag")
    )


def failed_payment_flag(f1h: Column, f1d: Column) -> Column:
    return _true(f1h >= 1) | _true(f1d >= 2)


def flag_failed_payments(velocity: DataFrame) -> DataFrame:
    """Orders after at least one failed charge in the hour or two in the day."""
    return velocity.select("delivery_id", failed_payment_flag(F.col("fail_charges_1hr"), F.col("fail_charges_1d")).alias("flag"))


def address_cut(df: DataFrame) -> DataFrame:
    """One row: the 0.9 quantile of lifetime address counts (exact, interpolated)."""
    return df.agg(F.percentile(F.col("cx_unique_addresses").cast("double"), 0.9).alias("p90_addresses"))


def address_velocity_flag() -> Column:
    return (
        _true(F.col("unique_address_past_1day") >= 2)
        | _true(F.col("unique_address_past_7day") >= 3)
        | _true(F.col("cx_unique_addresses") > F.col("p90_addresses"))
    )


def flag_address_velocity(features: DataFrame) -> DataFrame:
    """Orders with 2+ addresses in a day, 3+ in a week, or a top-decile lifetime count."""
    return features.crossJoin(F.broadcast(address_cut(features))).select(
        "delivery_id", "p90_addresses", address_velocity_flag().alias("flag")
    )


def device_cut(labeled: DataFrame) -> DataFrame:
    """One row: cut = max(0.01, 2 × share of current orders that were disputed)."""
    return labeled.agg(F.greatest(F.lit(0.01), 2 * F.avg("received_chargeback")).alias("cut"))


def risky_device_flag() -> Column:
    return _true(F.col("device_pct_chargeback") >= F.col("cut")) | _true(F.col("device_prior_chargebacks") >= 2)


def flag_risky_device(device: DataFrame, labeled: DataFrame) -> DataFrame:
    """Orders on devices with a high prior chargeback share or repeated disputes."""
    return device.crossJoin(F.broadcast(device_cut(labeled))).select("delivery_id", "cut", risky_device_flag().alias("flag"))


def score_cut(df: DataFrame) -> DataFrame:
    return df.agg(F.percentile("risk_score", 0.9).alias("p90_score"))


def high_score_flag(threshold: float | None = None) -> Column:
    flag = _true(F.col("risk_score") > F.col("p90_score"))
    if threshold is not None:
        flag = flag | _true(F.col("risk_score") > F.lit(float(threshold)))
    return flag


def flag_high_score(current: DataFrame, threshold: float | None = None) -> DataFrame:
    """Orders with a top-decile risk score, or above ``threshold`` when given."""
    return current.crossJoin(F.broadcast(score_cut(current))).select(
        "delivery_id", "p90_score", high_score_flag(threshold).alias("flag")
    )


def value_cut(df: DataFrame) -> DataFrame:
    return df.agg(F.percentile(F.coalesce(F.col("gov"), F.lit(0)).cast("double"), 0.8).alias("p80_gov"))


def high_value_flag() -> Column:
    return _true(F.coalesce(F.col("gov"), F.lit(0)) > F.col("p80_gov"))


def flag_high_value(current: DataFrame) -> DataFrame:
    """Orders in the top fifth of order value (null value counted as 0)."""
    return current.crossJoin(F.broadcast(value_cut(current))).select("delivery_id", "p80_gov", high_value_flag().alias("flag"))


def platform_rates(labeled: DataFrame) -> DataFrame:
    return labeled.groupBy("platform").agg(F.avg("is_fraudulent_chargeback").alias("platform_rate"))


def flag_risky_platform(labeled: DataFrame) -> DataFrame:
    """Orders from platforms (stored text, null its own) with a fraud rate above overall."""
    base = labeled.agg(F.avg("is_fraudulent_chargeback").alias("baseline_rate"))
    joined = salted_lookup(labeled, platform_rates(labeled), ["platform"], "delivery_id")
    return joined.crossJoin(F.broadcast(base)).select(
        "delivery_id", "platform_rate", "baseline_rate",
        _true(F.col("platform_rate") > F.col("baseline_rate")).alias("flag"),
    )


def risk_rule_flags(enriched: DataFrame, score_threshold: float | None = None, keep: list[str] | None = None) -> DataFrame:
    """All seven flags per enriched order, plus rules_hit (0-7).

    One global aggregate yields every baseline and cut-off; weekday-hour cell rates are
    broadcast (bounded at 168 rows) and platform rates are a salted lookup. They are stored
    first, so their size is known: the orders are shuffled only if there are very many platforms.
    """
    keep = keep or []
    glob = enriched.agg(
        F.avg("is_fraudulent_chargeback").alias("baseline_rate"),
        F.greatest(F.lit(0.01), 2 * F.avg("received_chargeback")).alias("cut"),
        F.percentile(F.col("cx_unique_addresses").cast("double"), 0.9).alias("p90_addresses"),
        F.percentile("risk_score", 0.9).alias("p90_score"),
        F.percentile(F.coalesce(F.col("gov"), F.lit(0)).cast("double"), 0.8).alias("p80_gov"),
    )
    df = broadcast_lookup(_cells(enriched), hot_window_rates(enriched), ["_dow", "_hour"])
    df = salted_lookup(df, store_rows(platform_rates(enriched)), ["platform"], "delivery_id")
    df = df.crossJoin(F.broadcast(glob))
    flags = {
        "hot_window": _true(F.col("cell_rate") > F.col("baseline_rate")),
        "failed_payment": failed_payment_flag(F.col("fail_charges_1hr"), F.col("fail_charges_1d")),
        "address_velocity": address_velocity_flag(),
        "risky_device": risky_device_flag(),
        "high_score": high_score_flag(score_threshold),
        "high_value": high_value_flag(),
        "risky_platform": _true(F.col("platform_rate") > F.col("baseline_rate")),
    }
    out = df.select("delivery_id", *keep, *[c.alias(n) for n, c in flags.items()])
    hits = sum(F.col(n).cast("int") for n in RULE_KEYS)
    return out.withColumn("rules_hit", hits.cast("int"))


def rule_recommendations(flags: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per order and triggered rule with that rule's playbook from the catalogue
    (a fixed handful of rows, broadcast)."""
    pairs = F.array(*[F.struct(F.lit(k).alias("rule_key"), F.col(k).alias("on")) for k in RULE_KEYS])
    hit = flags.select("delivery_id", F.inline(pairs)).where(F.col("on"))
    cat = catalog.select("rule_key", "priority", "title", "actions", "kpis", "tags")
    return hit.join(F.broadcast(cat), "rule_key").select(
        "delivery_id", "rule_key", "priority", "title", "actions", "kpis", "tags"
    )


def _reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB) for the rules, built on the brute-force feature SQL."""
    from riskframe.operators.features import HISTORY_FEATURES_BUILD_SQL

    base = f"""WITH h AS ({HISTORY_FEATURES_BUILD_SQL}),
g AS (SELECT avg(is_fraudulent_chargeback) AS baseline_rate,
             greatest(0.01, 2 * avg(received_chargeback)) AS cut,
             quantile_cont(cx_unique_addresses, 0.9) AS p90_addresses,
             quantile_cont(risk_score, 0.9) AS p90_score,
             quantile_cont(coalesce(gov, 0), 0.8) AS p80_gov FROM h),
cells AS (SELECT isodow(created_at) AS d, hour(created_at) AS hr, avg(is_fraudulent_chargeback) AS cell_rate
          FROM h WHERE created_at IS NOT NULL GROUP BY ALL),
plat AS (SELECT platform, avg(is_fraudulent_chargeback) AS platform_rate FROM h GROUP BY platform),
x AS (SELECT h.*, g.*, cells.cell_rate, plat.platform_rate FROM h CROSS JOIN g
      LEFT JOIN cells ON cells.d = isodow(h.created_at) AND cells.hr = hour(h.created_at)
      LEFT JOIN plat ON plat.platform IS NOT DISTINCT FROM h.platform),
f AS (SELECT delivery_id, created_at, is_fraudulent_chargeback,
        coalesce(cell_rate > baseline_rate, false) AS hot_window,
        coalesce(fail_charges_1hr >= 1, false) OR coalesce(fail_charges_1d >= 2, false) AS failed_payment,
        coalesce(unique_address_past_1day >= 2, false) OR coalesce(unique_address_past_7day >= 3, false)
          OR coalesce(cx_unique_addresses > p90_addresses, false) AS address_velocity,
        coalesce(device_pct_chargeback >= cut, false) OR coalesce(device_prior_chargebacks >= 2, false) AS risky_device,
        coalesce(risk_score > p90_score, false) AS high_score,
        coalesce(coalesce(gov, 0) > p80_gov, false) AS high_value,
        coalesce(platform_rate > baseline_rate, false) AS risky_platform,
        cell_rate, baseline_rate, p90_addresses, cut, p90_score, p80_gov, platform_rate
      FROM x),
flags AS (SELECT *, CAST(hot_window AS INTEGER) + CAST(failed_payment AS INTEGER) + CAST(address_velocity AS INTEGER)
                  + CAST(risky_device AS INTEGER) + CAST(high_score AS INTEGER) + CAST(high_value AS INTEGER)
                  + CAST(risky_platform AS INTEGER) AS rules_hit FROM f)"""
    keys = ", ".join(RULE_KEYS)
    pairs = [(a, b) for i, a in enumerate(sorted(RULE_KEYS)) for b in sorted(RULE_KEYS)[i:]]
    unpivot = " UNION ALL ".join(f"SELECT delivery_id, '{k}' AS rule_key FROM flags WHERE {k}" for k in RULE_KEYS)
    perf = " UNION ALL ".join(
        f"SELECT '{k}' AS rule_key, count(*) AS orders, count(*) FILTER (WHERE {k}) AS flagged, "
        f"count(*) FILTER (WHERE {k}) / count(*) AS flagged_share, "
        f"avg(is_fraudulent_chargeback) FILTER (WHERE {k}) AS fraud_rate_flagged, "
        f"avg(is_fraudulent_chargeback) FILTER (WHERE NOT {k}) AS fraud_rate_unflagged FROM flags"
        for k in RULE_KEYS
    )
    overlap = " UNION ALL ".join(
        f"SELECT '{a}' AS rule_a, '{b}' AS rule_b, count(*) FILTER (WHERE {a} AND {b}) AS both_flagged, "
        f"count(*) FILTER (WHERE {a} OR {b}) AS either_flagged FROM flags"
        for a, b in pairs
    )
    return {
        "flag_hot_windows": f"{base} SELECT delivery_id, cell_rate, baseline_rate, hot_window AS flag FROM flags",
        "flag_failed_payments": f"{base} SELECT delivery_id, failed_payment AS flag FROM flags",
        "flag_address_velocity": f"{base} SELECT delivery_id, p90_addresses, address_velocity AS flag FROM flags",
        "flag_risky_device": f"{base} SELECT delivery_id, cut, risky_device AS flag FROM flags",
        "flag_high_score": f"{base} SELECT delivery_id, p90_score, high_score AS flag FROM flags",
        "flag_high_value": f"{base} SELECT delivery_id, CAST(p80_gov AS DOUBLE) AS p80_gov, high_value AS flag FROM flags",
        "flag_risky_platform": f"{base} SELECT delivery_id, platform_rate, baseline_rate, risky_platform AS flag FROM flags",
        "risk_rule_flags": f"{base} SELECT delivery_id, {keys}, CAST(rules_hit AS INTEGER) AS rules_hit FROM flags",
        "rule_recommendations": f"""{base}, hits AS ({unpivot})
SELECT hits.delivery_id, hits.rule_key, c.priority, c.title, c.actions, c.kpis, c.tags
FROM hits JOIN rule_catalog c ON c.rule_key = hits.rule_key""",
        "rule_performance": f"{base} {perf}",
        "rule_overlap": f"""{base}, o AS ({overlap})
SELECT rule_a, rule_b, both_flagged, either_flagged,
       CASE WHEN either_flagged > 0 THEN both_flagged / either_flagged END AS jaccard FROM o""",
        "review_queue_by_hour": f"""{base}
SELECT CAST(created_at AS DATE) AS date, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE rules_hit >= 1) AS flagged,
       count(*) FILTER (WHERE failed_payment OR risky_device OR high_score) AS step_up,
       count(*) FILTER (WHERE rules_hit >= 1 AND is_fraudulent_chargeback = 1) AS flagged_fraudulent
FROM flags WHERE created_at IS NOT NULL GROUP BY ALL""",
        "rate_by_risk_tier": f"""{base},
t AS (SELECT 'address_1day' AS dimension,
             CASE WHEN unique_address_past_1day IS NULL THEN 'unknown' WHEN unique_address_past_1day <= 0 THEN '0'
                  WHEN unique_address_past_1day = 1 THEN '1' WHEN unique_address_past_1day = 2 THEN '2' ELSE '3+' END AS tier,
             is_fraudulent_chargeback FROM h
      UNION ALL
      SELECT 'device', CASE WHEN device_deliveries IS NULL THEN 'unknown' WHEN device_deliveries = 1 THEN 'no_history'
                  WHEN device_prior_chargebacks = 0 THEN 'clean' WHEN device_pct_chargeback >= g.cut THEN 'at_or_above_cut'
                  ELSE 'below_cut' END, is_fraudulent_chargeback FROM h, g)
SELECT dimension, tier, count(*) AS orders, CAST(sum(is_fraudulent_chargeback) AS BIGINT) AS fraudulent,
       sum(is_fraudulent_chargeback) / count(*) AS fraud_rate FROM t GROUP BY ALL""",
    }


_REF = _reference_sql()
FLAG_HOT_WINDOWS_SQL = _REF["flag_hot_windows"]
FLAG_FAILED_PAYMENTS_SQL = _REF["flag_failed_payments"]
FLAG_ADDRESS_VELOCITY_SQL = _REF["flag_address_velocity"]
FLAG_RISKY_DEVICE_SQL = _REF["flag_risky_device"]
FLAG_HIGH_SCORE_SQL = _REF["flag_high_score"]
FLAG_HIGH_VALUE_SQL = _REF["flag_high_value"]
FLAG_RISKY_PLATFORM_SQL = _REF["flag_risky_platform"]
RISK_RULE_FLAGS_SQL = _REF["risk_rule_flags"]
RULE_RECOMMENDATIONS_SQL = _REF["rule_recommendations"]
RULE_PERFORMANCE_SQL = _REF["rule_performance"]
RULE_OVERLAP_SQL = _REF["rule_overlap"]
REVIEW_QUEUE_BY_HOUR_SQL = _REF["review_queue_by_hour"]
RATE_BY_RISK_TIER_SQL = _REF["rate_by_risk_tier"]
