"""Upserts and publishing: merges are idempotent and equal the batch definitions."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from riskframe.operators import disputes, order_log
from riskframe.plans import publish
from riskframe.sources import read_table
from riskframe.streaming import disputes as dispute_stream
from tests.helpers import assert_rows


def test_current_orders_upsert_is_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="current-")
    log = read_table(spark, sf0001, "order_log")
    early = log.where("ingested_at < '2025-03-10'")
    late = log.where("ingested_at >= '2025-03-10'")
    publish.merge_current_orders(spark, early, root)
    publish.merge_current_orders(spark, late, root)
    again = publish.merge_current_orders(spark, log, root)
    assert_rows(again, order_log.current_orders(log).collect())


def test_dispute_stream_upserts_states(spark, sf0001):
    work = tempfile.mkdtemp(prefix="dispute-stream-")
    split = tempfile.mkdtemp(prefix="dispute-split-")
    rows = read_table(spark, sf0001, "disputes")
    rows.repartitionByRange(3, "updated_at").write.mode("overwrite").parquet(split)
    files = sorted(glob.glob(os.path.join(split, "part-*.parquet")))
    source = os.path.join(work, "source")
    os.makedirs(source)
    shutil.copy(files[0], source)
    dispute_stream.run_dispute_states(spark, source, work, files_per_batch=1)
    for f in files[1:]:
        shutil.copy(f, source)
    states = dispute_stream.run_dispute_states(spark, source, work, files_per_batch=1)
    assert_rows(states, disputes.dispute_states(rows).collect())


def test_weekly_feedback_rewrites_only_changed_weeks(spark, sf0001):
    out = tempfile.mkdtemp(prefix="feedback-")
    first = publish.publish_score_feedback(spark, sf0001, out)
    assert first
    assert publish.publish_score_feedback(spark, sf0001, out) == []
    assert spark.read.parquet(out).count() == publish.order_queries.score_outcome_feedback(spark, sf0001).count()


def test_feedback_follows_changed_and_emptied_weeks(spark, sf0001, tmp_path):
    out = str(tmp_path / "feedback")
    rows = publish.order_queries.score_outcome_feedback(spark, sf0001).cache()
    weeks = sorted({str(r.week_start) for r in rows.select("week_start").collect()})
    assert publish.publish_feedback(rows, out) == weeks
    later = rows.where(f"week_start <> '{weeks[0]}' AND NOT (week_start = '{weeks[2]}' AND outcome = 'none')")
    assert publish.publish_feedback(later, out) == [weeks[0], weeks[2]]
    assert_rows(publish.read_score_feedback(spark, out).select(*rows.columns), later.collect())
    assert publish.publish_feedback(later, out) == []
    assert publish.publish_feedback(rows.limit(0), out) == weeks[1:]
    assert publish.read_score_feedback(spark, out) is None
    assert publish.publish_feedback(rows, out) == weeks
    assert_rows(publish.read_score_feedback(spark, out).select(*rows.columns), rows.collect())
