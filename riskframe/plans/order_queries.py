"""Queries over the order log, failed charges and disputes in a table folder.

Each function takes a session and the folder holding ``order_log.parquet``,
``failed_charges.parquet``, ``disputes.parquet`` and ``rule_catalog.parquet`` and returns
its result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import disputes as disputes_ops
from riskframe.operators import backtest, change_points, client_signatures, clusters, device_caps, device_links
from riskframe.operators import distinct_summaries, evidence, features
from riskframe.operators import forecast, fraud_patterns, model, monitoring, order_log, profiles, propagation, rule_sets
from riskframe.operators import review_waits, rules, score_curve
from riskframe.session import cut_lineage, scratch_path, store_rows
from riskframe.sources import read_table
from riskframe.streaming import bursts as bursts_stream
from riskframe.streaming import decline_alerts
from riskframe.streaming import failed_charges as failed_charges_stream
from riskframe.streaming import order_stream


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders: the latest row of each delivery."""
    return order_log.latest_orders(read_table(spark, folder, "order_log"))


def states(spark: SparkSession, folder: str) -> DataFrame:
    """Current dispute states."""
    return disputes_ops.dispute_states(read_table(spark, folder, "disputes"))


def labels(spark: SparkSession, folder: str, current_orders: DataFrame | None = None) -> DataFrame:
    cur = current(spark, folder) if current_orders is None else current_orders
    return disputes_ops.chargeback_labels(cur, states(spark, folder))


def labeled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with received_chargeback, is_fraudulent_chargeback, chargeback_cost."""
    return disputes_ops.with_chargeback_labels(current(spark, folder), states(spark, folder)).drop("disputes")


def order_log_current(spark: SparkSession, folder: str) -> DataFrame:
    return order_log.current_orders(read_table(spark, folder, "order_log"))


def order_log_version_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_log.order_log_version_report(read_table(spark, folder, "order_log"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return order_log.late_arrival_profile(read_table(spark, folder, "order_log"))


def dispute_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return states(spark, folder)


def reason_fraud_map(spark: SparkSession, folder: str) -> DataFrame:
    return disputes_ops.reason_fraud_map(read_table(spark, folder, "disputes"))


def dispute_outcomes_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return disputes_ops.dispute_outcomes_by_reason(states(spark, folder))


def chargeback_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels(spark, folder)


def chargeback_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return disputes_ops.chargeback_lag_profile(current(spark, folder), states(spark, folder))


def consumer_age(spark: SparkSession, folder: str) -> DataFrame:
    return features.consumer_age(current(spark, folder))


def order_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return features.order_sequences(current(spark, folder))


def lifetime_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return features.lifetime_addresses(current(spark, folder))


def address_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return features.address_velocity(current(spark, folder))


def failed_charge_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return features.failed_charge_velocity(current(spark, folder), read_table(spark, folder, "failed_charges"))


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    return features.device_history(labeled_orders(spark, folder))


def consumer_history(spark: SparkSession, folder: str) -> DataFrame:
    return features.consumer_history(labeled_orders(spark, folder))


def history_features_build(spark: SparkSession, folder: str) -> DataFrame:
    # Every feature pass reads the labelled orders, so they are stored first.
    labeled = store_rows(labeled_orders(spark, folder))
    return features.history_features(labeled, read_table(spark, folder, "failed_charges"))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched order table (history_features_build), stored once so the rule
    and monitoring plans built on it start from stored rows."""
    return store_rows(history_features_build(spark, folder))


def _flags_with(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    return rules.risk_rule_flags(enriched(spark, folder), keep=keep)


def flag_hot_windows(spark: SparkSession, folder: str) -> DataFrame:
    return rules.flag_hot_windows(labeled_orders(spark, folder))


def flag_failed_payments(spark: SparkSession, folder: str) -> DataFrame:
    return rules.flag_failed_payments(failed_charge_velocity(spark, folder))


def flag_address_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return rules.flag_address_velocity(features.address_features(current(spark, folder)))


def flag_risky_device(spark: SparkSession, folder: str) -> DataFrame:
    lab = labeled_orders(spark, folder)
    return rules.flag_risky_device(features.device_history(lab), lab)


def flag_high_score(spark: SparkSession, folder: str) -> DataFrame:
    return rules.flag_high_score(current(spark, folder))


def flag_high_value(spark: SparkSession, folder: str) -> DataFrame:
    return rules.flag_high_value(current(spark, folder))


def flag_risky_platform(spark: SparkSession, folder: str) -> DataFrame:
    return rules.flag_risky_platform(labeled_orders(spark, folder))


def risk_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rules.risk_rule_flags(enriched(spark, folder))


def rule_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_recommendations(risk_rule_flags(spark, folder), read_table(spark, folder, "rule_catalog"))


def rule_performance(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.rule_performance(_flags_with(spark, folder, ["is_fraudulent_chargeback"]))


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.rule_overlap(risk_rule_flags(spark, folder))


def review_queue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.review_queue_by_hour(_flags_with(spark, folder, ["created_at", "is_fraudulent_chargeback"]))


def rate_by_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.rate_by_risk_tier(enriched(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.threshold_sweep(labeled_orders(spark, folder))


def score_threshold_optimize(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.score_threshold_optimize(labeled_orders(spark, folder))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.score_calibration(labeled_orders(spark, folder))


def weekly_chargeback_cost(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekly_chargeback_cost(labeled_orders(spark, folder))


def consumer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.consumer_risk_profile(labeled_orders(spark, folder), read_table(spark, folder, "failed_charges"))


def device_sharing(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.device_sharing(labeled_orders(spark, folder))


def new_address_first_order_risk(spark: SparkSession, folder: str) -> DataFrame:
    lab = labeled_orders(spark, folder)
    seq = features.order_sequences(lab).join(lab.select("delivery_id", "is_fraudulent_chargeback"), "delivery_id")
    return profiles.new_address_first_order_risk(seq)


def consumer_age_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    lab = labeled_orders(spark, folder)
    aged = features.consumer_age(lab).join(lab.select("delivery_id", "is_fraudulent_chargeback"), "delivery_id")
    return profiles.consumer_age_cohorts(aged)


def approx_daily_distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_daily_distinct_entities(current(spark, folder))


def approx_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_value_deciles(current(spark, folder))


def score_outcome_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.score_outcome_feedback(labeled_orders(spark, folder))


def linked_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.linked_account_clusters(current(spark, folder))


def card_testing_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the failed charges as a stream and returns the bursts after its last batch."""
    work = scratch_path(spark, "card-bursts")
    return bursts_stream.run_card_bursts_stream(spark, f"{folder.rstrip('/')}/failed_charges.parquet", work)


def failed_charge_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the hourly decline-count stream over the charge file to its end in a fresh
    work folder and returns the published counts."""
    work = scratch_path(spark, "failed-charge-hourly")
    return failed_charges_stream.run_hourly_decline_counts(spark, f"{folder.rstrip('/')}/failed_charges.parquet", work)


def order_stream_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the daily order-trend stream over the order log to its end in a fresh work
    folder and returns the published daily table."""
    work = scratch_path(spark, "order-stream-daily")
    return order_stream.run_daily_order_trends(spark, f"{folder.rstrip('/')}/order_log.parquet", work)


def train_fraud_model(spark: SparkSession, folder: str, out_root: str, orders: DataFrame | None = None) -> DataFrame:
    """Trains and scores the fraud model, saving the model and its areas under the ROC
    curve (model and third-party score alone) under ``out_root``, a new folder. ``orders`` is
    the enriched order table, if there already."""
    orders = enriched(spark, folder) if orders is None else orders
    scored, aucs = model.train_and_score(orders, f"{out_root}/model")
    spark.createDataFrame(sorted(aucs.items()), "metric string, value double").coalesce(1).write.parquet(
        f"{out_root}/metrics")
    return scored


def fraud_model_train(spark: SparkSession, folder: str) -> DataFrame:
    return train_fraud_model(spark, folder, scratch_path(spark, "fraud-model"))


def ring_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud, dispute and cost figures per linked-account ring."""
    lab = labeled_orders(spark, folder)
    return clusters.ring_risk_summary(clusters.linked_account_clusters(lab), lab)


def rule_hit_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of orders that each rule flags."""
    return monitoring.rule_hit_daily_trend(_flags_with(spark, folder, ["created_at"]))


def fraud_model_weekly_auc(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Weekly areas under the ROC curve of the fraud model and of the third-party score.

    Each run is added to the ``history`` table (by default a new one in the scratch folder)
    with the time it ran."""
    history = history or scratch_path(spark, "model-auc-history")
    orders = enriched(spark, folder)
    scored = train_fraud_model(spark, folder, scratch_path(spark, "fraud-model"), orders)
    times = orders.select("delivery_id", "created_at", "risk_score")
    weekly = cut_lineage(monitoring.weekly_auc(scored.join(times, "delivery_id")))
    weekly.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(history)
    return weekly


def chargeback_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected final chargeback rate of each order week."""
    return forecast.chargeback_forecast(current(spark, folder), states(spark, folder))


def dispute_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier undisputed orders behind each open dispute."""
    return evidence.dispute_evidence(labeled_orders(spark, folder), states(spark, folder))


def rule_backtest_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """What each risk rule would have caught and cost, week by week, with past knowledge only."""
    log, disputes = read_table(spark, folder, "order_log"), read_table(spark, folder, "disputes")
    return backtest.rule_backtest_weekly(log, disputes, enriched(spark, folder))


def decline_then_order_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Reads orders and failed charges as streams and returns the alerts after their last batch."""
    root, work = folder.rstrip("/"), scratch_path(spark, "decline-alerts")
    return decline_alerts.run_decline_alerts(spark, f"{root}/order_log.parquet", f"{root}/failed_charges.parquet", work)


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """The risk that every account takes over from accounts with known fraud."""
    return propagation.risk_propagation(labeled_orders(spark, folder))


def rule_set_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The risk rules to switch on together under each daily limit of reviews."""
    return rule_sets.rule_set_selection(_flags_with(spark, folder, ["created_at", "is_fraudulent_chargeback", "chargeback_cost"]))


def rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of days with a steady fraud rate, overall and per platform."""
    return change_points.rate_change_points(labeled_orders(spark, folder))


def score_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud probability of every risk score."""
    return score_curve.score_probability(labeled_orders(spark, folder))


def stored_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sums the order log up by date, stores the summaries, and answers date ranges from them."""
    summaries = distinct_summaries.add_to_summaries(read_table(spark, folder, "order_log"), scratch_path(spark, "daily-summaries"))
    return distinct_summaries.distinct_in_ranges(summaries)


def fraud_pattern_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute combinations common among fraudulent orders, and how often they are fraud."""
    items = fraud_patterns.order_items(labeled_orders(spark, folder), read_table(spark, folder, "failed_charges"))
    return fraud_patterns.fraud_patterns(items)


def relink_devices(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Writes the linked devices, and the measured share of all such pairs they are, under
    ``out_root``, a new folder; returns the links."""
    orders = cut_lineage(current(spark, folder).select("device_id", *device_links.TRACES))
    device_links.device_relinking(orders).write.parquet(f"{out_root}/links")
    links = spark.read.parquet(f"{out_root}/links")
    device_links.share_found(links, orders).write.parquet(f"{out_root}/share_found")
    return links


def device_relinking(spark: SparkSession, folder: str) -> DataFrame:
    return relink_devices(spark, folder, scratch_path(spark, "device-links"))


def client_signature_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per kind of client software."""
    orders = order_log.latest_orders_with_agent(read_table(spark, folder, "order_log"))
    return client_signatures.client_signature_risk(disputes_ops.with_chargeback_labels(orders, states(spark, folder)))


def review_queue_wait(spark: SparkSession, folder: str) -> DataFrame:
    """How long flagged orders wait for review at each hour of the day, by load of the reviewers."""
    return review_waits.review_queue_wait(_flags_with(spark, folder, ["created_at"]))


def device_cap_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """What caps on a device's orders per day would have stopped."""
    return device_caps.device_cap_simulation(labeled_orders(spark, folder))
