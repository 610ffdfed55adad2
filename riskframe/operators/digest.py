"""Insight digest: the insights rendered as short findings per report section.

Each section yields at most three findings in a fixed order, or one fallback line when
its inputs are empty. All inputs are small grouped tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pct(x: Column) -> Column:
    """Two-decimal percent text, a dash when missing."""
    return F.coalesce(F.concat(F.format_number(x * 100, 2), F.lit("%")), F.lit("—"))


def signed_pct_points(x: Column) -> Column:
    return F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), F.format_number(x * 100, 2), F.lit(" pp"))


def dollars(cents: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(cents / 100.0, 2))


def _section(name: str, findings: DataFrame, fallback: str) -> DataFrame:
    """Numbers a section's findings (at most three) or returns its fallback line."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "text")))
    texts = findings.agg(F.transform(ranked, lambda x: x["text"]).alias("texts"))
    chosen = texts.select(
        F.when(F.size("texts") > 0, F.slice("texts", 1, 3)).otherwise(F.array(F.lit(fallback))).alias("texts")
    )
    return chosen.select(F.lit(name).alias("section"), F.posexplode("texts").alias("seq", "text")).select(
        "section", (F.col("seq") + 1).cast("int").alias("seq"), "text"
    )


def insight_digest(
    rate_trend: DataFrame,
    cost_trend: DataFrame,
    score_corr: DataFrame,
    platform_extremes: DataFrame,
    address_insight: DataFrame,
    failed_tiers: DataFrame,
    value_extremes: DataFrame,
) -> DataFrame:
    """Findings as (section, seq, text) for the sections trends, cost, score, platform,
    addresses, failed_charges and order_value. Findings are ordered by a fixed rank so
    the text never depends on partitioning."""

    def ordered(df: DataFrame, rank: Column, text: Column) -> DataFrame:
        return df.select(rank.cast("string").alias("rank"), text.alias("text")).where(F.col("text").isNotNull())

    trends = ordered(
        rate_trend,
        F.when(F.col("metric") == "fraud_rate", 0).otherwise(1),
        F.concat(
            F.when(F.col("metric") == "fraud_rate", F.lit("Fraud rate")).otherwise(F.lit("Chargeback rate")),
            F.lit(" averaged "), pct(F.col("last_mean")), F.lit(" over the last 7 days vs "),
            pct(F.col("prior_mean")), F.lit(" before ("), signed_pct_points(F.col("delta")), F.lit(")."),
        ),
    )
    cost = ordered(
        # without daily rows there is no cost to speak of, not a cost of zero
        cost_trend.where(F.col("last7_cost").isNotNull()).select(
            F.array(
                F.struct(F.lit(0).alias("r"), F.concat(F.lit("Chargeback cost in the last 7 daily rows: "),
                                                      dollars(F.col("last7_cost")), F.lit(".")).alias("t")),
                F.struct(F.lit(1).alias("r"), F.concat(F.lit("Change vs the 7 rows before: "),
                                                      F.when(F.col("change") >= 0, F.lit("+")).otherwise(F.lit("-")),
                                                      dollars(F.abs(F.col("change"))), F.lit(".")).alias("t")),
                F.struct(F.lit(2).alias("r"), F.concat(F.lit("Lifetime chargeback cost: "),
                                                      dollars(F.col("lifetime_cost")), F.lit(".")).alias("t")),
            ).alias("a")
        ).select(F.inline("a")),
        F.col("r"),
        F.col("t"),
    )
    score = ordered(
        score_corr.select(
            F.array(
                F.struct(F.lit(0).alias("r"), F.concat(F.lit("Mean risk score "), F.format_number("avg_risk_score", 2),
                                                      F.lit(", mean order value $"), F.format_number("avg_gov_dollars", 2),
                                                      F.lit(".")).alias("t")),
                F.struct(F.lit(1).alias("r"), F.concat(F.lit("Daily mean score vs daily fraud rate: r = "),
                                                      F.format_number("daily_correlation", 3),
                                                      F.lit(" over "), F.col("days").cast("string"),
                                                      F.lit(" days.")).alias("t")),
            ).alias("a")
        ).select(F.inline("a")),
        F.col("r"),
        F.col("t"),
    )

    def extremes(df: DataFrame, key: Column, noun: str) -> DataFrame:
        return ordered(
            df,
            F.when(F.col("extreme") == "highest", 0).otherwise(1),
            F.concat(
                F.initcap(F.col("extreme")), F.lit(f" fraud {noun}: "), F.coalesce(key, F.lit("(missing)")),
                F.lit(" at "), pct(F.col("fraud_rate")), F.lit(" vs "), pct(F.col("baseline_rate")),
                F.lit(" overall."),
            ),
        )

    platform = extremes(platform_extremes, F.col("platform"), "platform")
    # A null bin means order values did not split into bins; that is the fallback case.
    value = extremes(value_extremes.where(F.col("bin_label").isNotNull()), F.col("bin_label"), "order-value bin")
    address = ordered(
        address_insight.select(
            F.array(
                F.struct(F.lit(0).alias("r"), F.concat(F.lit("Highest fraud at "),
                                                      F.format_number("top_count", 0),
                                                      F.lit(" lifetime addresses: "), pct(F.col("top_rate")),
                                                      F.lit(" vs "), pct(F.col("baseline_rate")),
                                                      F.lit(" overall.")).alias("t")),
                F.struct(F.lit(1).alias("r"), F.when(F.col("multi_address_mean").isNotNull(),
                                                    F.concat(F.lit("Consumers with 2+ addresses average "),
                                                             pct(F.col("multi_address_mean")),
                                                             F.lit(" fraud per bucket."))).alias("t")),
            ).alias("a")
        ).select(F.inline("a")),
        F.col("r"),
        F.col("t"),
    )
    failed = ordered(
        failed_tiers,
        F.col("tier"),
        F.concat(F.lit("Orders with "), F.col("tier"), F.lit(" failed charges in the prior day: "),
                 pct(F.col("mean_rate")), F.lit(" mean fraud rate.")),
    )
    sections = [
        _section("trends", trends, "Not enough dated history to compare the last two weeks."),
        _section("cost", cost, "No chargeback cost recorded yet."),
        _section("score", score, "No risk scores to summarize."),
        _section("platform", platform, "No platform data."),
        _section("addresses", address, "No address-count data."),
        _section("failed_charges", failed, "No failed-charge data."),
        _section("order_value", value, "Order values do not split into bins."),
    ]
    return reduce(DataFrame.unionByName, sections)
