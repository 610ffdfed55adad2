"""Report queries over the spreadsheet export in a table folder.

Each function takes a session and the folder holding ``order_sheet.parquet`` and returns
the result DataFrame lazily; ``publish_report`` in ``riskframe.plans.report`` computes them
all from one prepared table and writes them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import binning, correlations, digest, export_checks, insights, metrics, prepare, rate_cube
from riskframe.operators import rate_intervals as intervals
from riskframe.session import cut_lineage, scratch_path
from riskframe.sources import load_order_sheet


def prepared_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, prepared export (order_sheet_clean)."""
    return prepare.prepare_orders(load_order_sheet(spark, f"{folder.rstrip('/')}/order_sheet.parquet"))


def order_sheet_clean(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_sheet(spark, folder)


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.overall_kpis(prepared_sheet(spark, folder))


def daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_trends(prepared_sheet(spark, folder))


def daily_trends_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_trends_gap_filled(metrics.daily_trends(prepared_sheet(spark, folder)))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.date_range(prepared_sheet(spark, folder))


def rate_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rate_by_platform(prepared_sheet(spark, folder))


def rate_by_address_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rate_by_address_count(prepared_sheet(spark, folder))


def rate_by_failed_charges(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rate_by_failed_charges(prepared_sheet(spark, folder))


def rate_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rate_by_weekday_hour(prepared_sheet(spark, folder))


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weekday_hour_matrix(prepared_sheet(spark, folder))


def value_decile_edges(spark: SparkSession, folder: str) -> DataFrame:
    return binning.value_decile_edges(prepared_sheet(spark, folder))


def rate_by_value_decile(spark: SparkSession, folder: str) -> DataFrame:
    return binning.rate_by_value_decile(prepared_sheet(spark, folder))


def rate_by_platform_value_decile(spark: SparkSession, folder: str) -> DataFrame:
    return binning.rate_by_platform_value_decile(prepared_sheet(spark, folder))


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return correlations.label_correlations(prepared_sheet(spark, folder))


def top_predictors(spark: SparkSession, folder: str) -> DataFrame:
    return correlations.top_predictors(correlations.label_correlations(prepared_sheet(spark, folder)))


def _daily_and_kpis(spark: SparkSession, folder: str):
    p = prepared_sheet(spark, folder)
    return p, metrics.daily_trends(p), metrics.overall_kpis(p)


def period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    return insights.period_over_period(metrics.daily_trends(prepared_sheet(spark, folder)))


def rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.rate_trend(metrics.daily_trends(prepared_sheet(spark, folder)))


def cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    _, daily, kpis = _daily_and_kpis(spark, folder)
    return insights.cost_trend(daily, kpis)


def score_fraud_correlation(spark: SparkSession, folder: str) -> DataFrame:
    _, daily, kpis = _daily_and_kpis(spark, folder)
    return insights.score_fraud_correlation(daily, kpis)


def platform_extremes(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared_sheet(spark, folder)
    return insights.platform_extremes(metrics.rate_by_platform(p), metrics.overall_kpis(p))


def address_insight(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared_sheet(spark, folder)
    return insights.address_insight(metrics.rate_by_address_count(p), metrics.overall_kpis(p))


def failed_charge_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.failed_charge_tiers(metrics.rate_by_failed_charges(prepared_sheet(spark, folder)))


def value_bin_extremes(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared_sheet(spark, folder)
    return insights.value_bin_extremes(binning.rate_by_value_decile(p), metrics.overall_kpis(p))


def report_tables(prepared: DataFrame) -> dict[str, DataFrame]:
    """Every report result from one prepared table, keyed by result name."""
    daily = metrics.daily_trends(prepared)
    kpis = metrics.overall_kpis(prepared)
    by_platform = metrics.rate_by_platform(prepared)
    by_address = metrics.rate_by_address_count(prepared)
    by_failed = metrics.rate_by_failed_charges(prepared)
    by_bin = binning.rate_by_value_decile(prepared)
    corr = correlations.label_correlations(prepared)
    rate_trend_df = insights.rate_trend(daily)
    cost = insights.cost_trend(daily, kpis)
    score = insights.score_fraud_correlation(daily, kpis)
    plat = insights.platform_extremes(by_platform, kpis)
    addr = insights.address_insight(by_address, kpis)
    tiers = insights.failed_charge_tiers(by_failed)
    vbin = insights.value_bin_extremes(by_bin, kpis)
    return {
        "overall_kpis": kpis,
        "daily_trends": daily,
        "date_range": metrics.date_range(prepared),
        "rate_by_platform": by_platform,
        "rate_by_address_count": by_address,
        "rate_by_failed_charges": by_failed,
        "value_decile_edges": binning.value_decile_edges(prepared),
        "rate_by_value_decile": by_bin,
        "rate_by_weekday_hour": metrics.rate_by_weekday_hour(prepared),
        "weekday_hour_matrix": metrics.weekday_hour_matrix(prepared),
        "label_correlations": corr,
        "top_predictors": correlations.top_predictors(corr),
        "period_over_period": insights.period_over_period(daily),
        "rate_trend": rate_trend_df,
        "cost_trend": cost,
        "score_fraud_correlation": score,
        "platform_extremes": plat,
        "address_insight": addr,
        "failed_charge_tiers": tiers,
        "value_bin_extremes": vbin,
    }


def insight_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Prepares the export once, as a stored table that all sections read."""
    path = scratch_path(spark, "prepared-export")
    prepared_sheet(spark, folder).drop("analyst_note").write.parquet(path)
    t = report_tables(spark.read.parquet(path))
    return digest.insight_digest(
        t["rate_trend"],
        t["cost_trend"],
        t["score_fraud_correlation"],
        t["platform_extremes"],
        t["address_insight"],
        t["failed_charge_tiers"],
        t["value_bin_extremes"],
    )


def fraud_rate_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rates for every combination of segments, marked where chance does not explain them."""
    return rate_cube.fraud_rate_cube(cut_lineage(prepared_sheet(spark, folder).select(*rate_cube.READ)))


def rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The range within which chance moves each segment's fraud rate."""
    return intervals.rate_intervals(cut_lineage(prepared_sheet(spark, folder).select(*intervals.READ)))


def _raw_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return load_order_sheet(spark, f"{folder.rstrip('/')}/order_sheet.parquet")


def parse_timestamp_values(spark: SparkSession, folder: str) -> DataFrame:
    return export_checks.parse_timestamp_values(_raw_sheet(spark, folder))


def flag_text_values(spark: SparkSession, folder: str) -> DataFrame:
    return export_checks.flag_text_values(_raw_sheet(spark, folder))


def numeric_text_values(spark: SparkSession, folder: str) -> DataFrame:
    return export_checks.numeric_text_values(_raw_sheet(spark, folder))


def order_sheet_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return export_checks.order_sheet_field_profile(_raw_sheet(spark, folder))


def order_sheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return export_checks.order_sheet_quarantine(_raw_sheet(spark, folder))
