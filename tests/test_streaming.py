"""Streaming jobs: final results equal the batch definitions, with late, repeated and re-delivered records and a
restart between runs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from .reference import reference_sql
from ledgerline.streaming import ledger, revenue, videos

from .conftest import assert_matches_sql


def _locations():
    root = tempfile.mkdtemp(prefix="stream-")
    return {k: f"{root}/{k}" for k in ("checkpoint", "state", "result", "inbox")}


def _split_into_files(spark, source, table, inbox, parts=3):
    """Write a table as several files in an inbox: its rows split three ways, the first part delivered twice."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=11)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{inbox}/{i}")
    pieces[0].coalesce(1).write.mode("overwrite").parquet(f"{inbox}/{parts}")
    return pieces


JOBS = [
    ("stream_credit_balance", ledger.stream_credit_balance_job),
    ("stream_low_balance_alerts", ledger.stream_low_balance_alerts_job),
    ("stream_daily_revenue", revenue.stream_daily_revenue_job),
    ("stream_video_counts", videos.stream_video_counts_job),
]


@pytest.mark.parametrize("name,job", JOBS)
def test_job_matches_reference(spark, odd, name, job):
    assert_matches_sql(job(spark, odd), odd, reference_sql(name))


def test_credit_balance_over_batches_and_restart(spark, odd):
    w = _locations()
    _split_into_files(spark, odd, "credit_histories", w["inbox"])
    ledger.stream_credit_balance(spark, w["inbox"], w["checkpoint"], w["result"], files_per_batch=1)
    # A restart with nothing new leaves the result unchanged.
    df = ledger.stream_credit_balance(spark, w["inbox"], w["checkpoint"], w["result"], files_per_batch=1)
    assert_matches_sql(df, odd, reference_sql("stream_credit_balance"))


def test_alerts_over_batches_with_late_rows(spark, odd):
    w = _locations()
    _split_into_files(spark, odd, "credit_histories", w["inbox"])
    df = ledger.stream_low_balance_alerts(spark, w["inbox"], w["checkpoint"], w["state"], w["result"], files_per_batch=1)
    assert_matches_sql(df, odd, reference_sql("stream_low_balance_alerts"))


def test_daily_revenue_over_batches(spark, odd):
    w = _locations()
    _split_into_files(spark, odd, "charges_view", w["inbox"])
    df = revenue.stream_daily_revenue(spark, w["inbox"], w["checkpoint"], w["state"], w["result"], files_per_batch=1)
    assert_matches_sql(df, odd, reference_sql("stream_daily_revenue"))


def test_video_counts_over_batches(spark, odd):
    w = _locations()
    _split_into_files(spark, odd, "videos", w["inbox"])
    df = videos.stream_video_counts(spark, w["inbox"], w["checkpoint"], w["result"], files_per_batch=1)
    assert_matches_sql(df, odd, reference_sql("stream_video_counts"))
    assert df.where(F.col("total") != F.col("faceless") + F.col("real_clone") + F.col("other")
                    + F.col("untyped")).count() == 0


def test_alerts_resume_after_a_stop_with_late_files(spark, odd):
    w = _locations()
    df = spark.read.parquet(f"{odd}/credit_histories.parquet")
    # The newest quarter of the ledger arrives first; older (late) rows and a re-delivered file come later.
    cutoff = df.selectExpr("percentile_approx(created_at, 0.75)").first()[0]
    newest, older = df.where(F.col("created_at") >= cutoff), df.where(F.col("created_at") < cutoff)
    newest.coalesce(1).write.parquet(f"{w['inbox']}/a")
    ledger.stream_low_balance_alerts(spark, w["inbox"], w["checkpoint"], w["state"], w["result"], files_per_batch=1)
    older.coalesce(1).write.parquet(f"{w['inbox']}/b")
    newest.coalesce(1).write.parquet(f"{w['inbox']}/c")
    again = ledger.stream_low_balance_alerts(spark, w["inbox"], w["checkpoint"], w["state"], w["result"], files_per_batch=1)
    assert_matches_sql(again, odd, reference_sql("stream_low_balance_alerts"))


def test_daily_revenue_survives_a_failure_mid_batch(spark, odd, monkeypatch):
    w = _locations()
    _split_into_files(spark, odd, "charges_view", w["inbox"])
    calls = {"n": 0}
    real = revenue.bucket_day_totals

    def fail_on_second_batch(current):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped for the test after the state merge")
        return real(current)

    monkeypatch.setattr(revenue, "bucket_day_totals", fail_on_second_batch)
    with pytest.raises(Exception):
        revenue.stream_daily_revenue(spark, w["inbox"], w["checkpoint"], w["state"], w["result"], files_per_batch=1)
    monkeypatch.setattr(revenue, "bucket_day_totals", real)
    df = revenue.stream_daily_revenue(spark, w["inbox"], w["checkpoint"], w["state"], w["result"], files_per_batch=1)
    assert_matches_sql(df, odd, reference_sql("stream_daily_revenue"))
