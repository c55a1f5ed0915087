"""Next-month credit spend forecasts per user and per service, and how far off they would have been.

Each series is the monthly spend of the monthly usage report over the ``WINDOW_MONTHS`` complete months before the
forecast month, months without usage counted as 0. The forecast is its exponentially weighted mean. Most users spend in
some months only, so their mean reaches far back; a series with usage in each of the last ``STEADY_MONTHS`` months has a
level to follow and weighs the latest months most. Weighted sums need one aggregation whatever a series' size, and a
very large account is combined map-side like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import report_date
from ..functions.columns import add_months_py, month_index, python_month_index
from ..functions.periods import MONTH, period_start
from ..plans.credits import monthly_credit_usage
from ..session import configure
from ..sources.staging import StagedTables

WINDOW_MONTHS = 12
STEADY_MONTHS = 6
# Weight of a month relative to the one after it, for intermittent and for steady series.
SLOW, FAST = 0.7, 0.3
LEVELS = {"user": "user_id", "service": "service_type"}


def monthly_series(usage: DataFrame, level: str) -> DataFrame:
    """Monthly spend per series key: ``series_key, idx, spent`` (``level`` is ``user`` or ``service``)."""
    return usage.groupBy(F.col(LEVELS[level]).alias("series_key"), month_index("month").alias("idx")).agg(
        F.sum("credits_spent").alias("spent"))


def forecast_series(series: DataFrame, target_idx: int, window: int = WINDOW_MONTHS) -> DataFrame:
    """Forecast for month ``target_idx`` from the ``window`` months before it, for every series with earlier usage.

    Columns: ``series_key``, ``active_months`` (of the window), ``mean_spent``, ``last_spent`` (in the month before),
    ``forecast_credits`` and ``actual_spent`` (in the target month, which the forecast does not see). A series without
    usage in the window is idle and its forecast is 0.
    """
    age = F.lit(target_idx - 1) - F.col("idx")
    inside = age.between(0, window - 1)
    total = lambda amount, when: F.coalesce(F.sum(F.when(when, amount)), F.lit(0.0))

    def weighted_mean(decay: float) -> Column:
        weights = sum(decay ** i for i in range(window))
        return total(F.col("spent") * F.pow(F.lit(decay), age), inside) / F.lit(weights)

    sums = series.where(age >= -1).groupBy("series_key").agg(
        F.max(age).alias("oldest"), F.count_if(inside & (F.col("spent") > 0)).alias("active_months"),
        F.count_if((age.between(0, STEADY_MONTHS - 1)) & (F.col("spent") > 0)).alias("recent_months"),
        (total(F.col("spent"), inside) / window).alias("mean_spent"), total(F.col("spent"), age == 0).alias("last_spent"),
        total(F.col("spent"), age == -1).alias("actual_spent"), weighted_mean(SLOW).alias("slow"),
        weighted_mean(FAST).alias("fast"))
    level = F.when(F.col("recent_months") == STEADY_MONTHS, F.col("fast")).otherwise(F.col("slow"))
    return sums.where("oldest >= 0").select(
        "series_key", "active_months", "mean_spent", "last_spent",
        F.greatest(level, F.lit(0.0)).alias("forecast_credits"), "actual_spent")


def credit_spend_forecast(usage: DataFrame, as_of: dt.date, window: int = WINDOW_MONTHS) -> DataFrame:
    """Forecasts for the month holding ``as_of``, per user and per service, in one table."""
    month = period_start(as_of, MONTH)
    parts = [forecast_series(monthly_series(usage, level), python_month_index(month), window).select(
        F.lit(level).alias("level"), F.coalesce("series_key", F.lit("(none)")).alias("series_key"),
        F.lit(month).alias("forecast_month"), "active_months", "mean_spent", "last_spent", "forecast_credits")
        for level in LEVELS]
    return parts[0].unionByName(parts[1])


def credit_spend_forecast_accuracy(usage: DataFrame, as_of: dt.date, window: int = WINDOW_MONTHS) -> DataFrame:
    """The last full month forecast from the months before it, beside what was really spent.

    One row per user and per service (NULL included) with usage before that month. ``baseline_spend`` is the spend of the
    month before, which a useful forecast has to beat.
    """
    month = add_months_py(period_start(as_of, MONTH), -1)
    parts = [forecast_series(monthly_series(usage, level), python_month_index(month), window).select(
        F.lit(level).alias("series_type"), F.col("series_key").alias("series_id"), F.lit(month).alias("month"),
        F.col("forecast_credits").alias("forecast_spend"), F.col("last_spent").alias("baseline_spend"),
        F.col("actual_spent").alias("actual_spend")) for level in LEVELS]
    return parts[0].unionByName(parts[1])


def _usage(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    s = StagedTables(spark, source_dir)
    return monthly_credit_usage(s.credit_histories, s.credit_events)


def credit_spend_forecast_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return credit_spend_forecast(_usage(spark, source_dir), report_date(spark, as_of))


def credit_spend_forecast_accuracy_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return credit_spend_forecast_accuracy(_usage(spark, source_dir), report_date(spark, as_of))
