"""Spark ML jobs: held-out churn quality, forecast accuracy against simple baselines, and cluster assignment."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.models import  forecast
from ledgerline.plans.credits import monthly_credit_usage
from ledgerline.sources.staging import StagedTables

AS_OF = dt.date(2024, 7, 15)


def test_forecast_beats_zero_and_stays_non_negative(spark, sf001):
    s = StagedTables(spark, sf001)
    usage = monthly_credit_usage(s.credit_histories, s.credit_events)
    held_out = dt.date(2024, 6, 1)
    fc = forecast.credit_spend_forecast(usage, held_out).where(F.col("level") == "user")
    assert fc.where(F.col("forecast_credits") < 0).count() == 0
    actual = usage.where(F.to_date("month") == F.lit(held_out)).groupBy("user_id").agg(
        F.sum("credits_spent").alias("actual"))
    joined = fc.join(actual, fc.series_key == actual.user_id, "left").select(
        "forecast_credits", F.coalesce("actual", F.lit(0.0)).alias("actual"))
    err = joined.agg(F.avg(F.abs(F.col("forecast_credits") - F.col("actual"))).alias("model"),
                     F.avg(F.abs(F.col("actual"))).alias("zero")).first()
    assert err["model"] < err["zero"]


@pytest.mark.parametrize("as_of", [AS_OF, dt.date(2024, 4, 2), dt.date(2023, 7, 1)])
def test_forecast_beats_the_last_month(spark, sf001, as_of):
    rows = forecast.credit_spend_forecast_accuracy_job(spark, sf001, as_of).collect()
    users, services = ([r for r in rows if r.series_type == kind] for kind in ("user", "service"))
    off = lambda name: np.array([getattr(r, name) - r.actual_spend for r in users])
    assert len(users) >= 200 and len({r.series_id for r in users}) == len(users)
    assert np.abs(off("forecast_spend")).mean() < np.abs(off("baseline_spend")).mean()
    assert (off("forecast_spend") ** 2).mean() < (off("baseline_spend") ** 2).mean()
    assert sum(abs(r.forecast_spend - r.actual_spend) for r in services) <= 0.4 * sum(r.actual_spend for r in services)


def test_forecast_follows_steady_series_and_averages_intermittent_ones(spark):
    month = lambda m: dt.datetime(2024, m, 1)
    usage = [("steady", month(m), "a", 10.0 if m < 5 else 20.0) for m in range(1, 7)]
    usage += [("rare", month(6), None, 8.0), ("idle", dt.datetime(2022, 1, 1), "a", 5.0), ("new", month(7), "a", 5.0)]
    df = spark.createDataFrame(usage, "user_id string, month timestamp, service_type string, credits_spent double")
    rows = {(r.series_type, r.series_id): r for r in forecast.credit_spend_forecast_accuracy(df, dt.date(2024, 8, 3)).collect()}
    assert set(rows) == {("user", u) for u in ("steady", "rare", "idle")} | {("service", "a"), ("service", None)}
    assert math.isclose(rows["user", "steady"].forecast_spend, sum(s * 0.3 ** i for i, s in enumerate((20, 20, 10, 10, 10, 10)))
                        * 0.7 / (1 - 0.3 ** 12))
    assert math.isclose(rows["user", "rare"].forecast_spend, 8 * 0.3 / (1 - 0.7 ** 12))
    assert tuple(rows["user", "idle"])[3:] == (0.0, 0.0, 0.0)
    assert (rows["service", "a"].baseline_spend, rows["service", "a"].actual_spend) == (20.0, 5.0)
