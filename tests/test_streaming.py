"""Streaming jobs: stopped and resumed over arriving files, the published tables equal
the batch definitions over all rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from riskframe.operators import bursts
from riskframe.streaming import bursts as bursts_stream
from riskframe.streaming import failed_charges, order_stream
from tests.helpers import assert_matches_sql


def _split_into_files(spark, src: str, n: int, order_by: str) -> list[str]:
    out = tempfile.mkdtemp(prefix="split-")
    spark.read.parquet(src).repartitionByRange(n, order_by).write.mode("overwrite").parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def _feed(files: list[str], dest: str) -> None:
    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copy(f, dest)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-work-")


def test_hourly_counts_resume_without_double_counting(spark, sf001, work):
    files = _split_into_files(spark, f"{sf001}/failed_charges.parquet", 4, "attempt_id")
    source = os.path.join(work, "source")
    _feed(files[:2], source)
    failed_charges.run_hourly_decline_counts(spark, source, f"{work}/out", files_per_batch=1)
    _feed(files[2:], source)
    failed_charges.run_hourly_decline_counts(spark, source, f"{work}/out", files_per_batch=1)
    # A rerun with nothing new changes nothing.
    result = failed_charges.run_hourly_decline_counts(spark, source, f"{work}/out")
    assert_matches_sql(result, sf001, failed_charges.HOURLY_DECLINE_COUNTS_SQL)


def test_daily_order_trends_follow_amendments(spark, sf001, work):
    files = _split_into_files(spark, f"{sf001}/order_log.parquet", 3, "ingested_at")
    source = os.path.join(work, "source")
    _feed(files[:1], source)
    order_stream.run_daily_order_trends(spark, source, f"{work}/out", files_per_batch=1)
    _feed(files[1:], source)
    result = order_stream.run_daily_order_trends(spark, source, f"{work}/out", files_per_batch=1)
    assert_matches_sql(result, sf001, order_stream.DAILY_ORDER_TRENDS_SQL)


def test_batch_bursts_match_reference_sql(spark, sf001):
    from riskframe.sources import read_table

    assert_matches_sql(bursts.card_testing_bursts(read_table(spark, sf001, "failed_charges")), sf001,
                       bursts.CARD_TESTING_BURSTS_SQL)


def test_streamed_bursts_count_late_attempts_and_resume(spark, sf001, work):
    """The newest file comes first and the stream stops before the others arrive."""
    files = _split_into_files(spark, f"{sf001}/failed_charges.parquet", 3, "attempted_at")
    source = os.path.join(work, "source")
    _feed(files[2:], source)
    bursts_stream.run_card_bursts_stream(spark, source, f"{work}/out", files_per_batch=1)
    _feed(files[:2], source)
    streamed = bursts_stream.run_card_bursts_stream(spark, source, f"{work}/out", files_per_batch=1)
    assert_matches_sql(streamed, sf001, bursts.CARD_TESTING_BURSTS_SQL)
