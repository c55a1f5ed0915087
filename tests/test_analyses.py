"""Analyses over the revenue and churn reports against their reference SQL."""

import datetime as dt

import pytest

from ledgerline.plans import analyses

AS_OF = dt.date(2024, 7, 15)

JOBS = [
    ("recurring_revenue_overview", analyses.recurring_revenue_overview_job),
    ("mrr_growth", analyses.mrr_growth_job),
    ("arr_growth", analyses.arr_growth_job),
    ("billing_cycle_preference", analyses.billing_cycle_preference_job),
    ("revenue_mix", analyses.revenue_mix_job),
    ("arpu_comparison", analyses.arpu_comparison_job),
    ("churn_trend", analyses.churn_trend_job),
    ("churn_reason_rates", analyses.churn_reason_rates_job),
    ("mrr_trend", analyses.mrr_trend_job),
    ("arr_trend", analyses.arr_trend_job),
    ("annual_plan_share", analyses.annual_plan_share_job),
    ("monthly_arpu_trend", analyses.monthly_arpu_trend_job),
    ("annual_revenue_growth", analyses.annual_revenue_growth_job),
]


def test_growth_filter_applies_before_lag(spark, sf001):
    df = analyses.mrr_growth_job(spark, sf001, AS_OF, since=dt.date(2024, 1, 1))
    first = df.orderBy("month").first()
    assert first["month"] == dt.date(2024, 1, 1) and first["prev_month_mrr"] is None


UNIFIED = ("period_start date, period_type string, period_year long, total_active_subscribers long, total_arpu long, "
           "monthly_mrr long, annual_recurring_revenue long")


def unified_rows(spark):
    """Three monthly rows and two annual ones, made up for the test."""
    return spark.createDataFrame([
        (dt.date(2023, 12, 1), "monthly", 2023, 10, 5, 50, None), (dt.date(2024, 2, 1), "monthly", 2024, 20, 6, 120, None),
        (dt.date(2024, 6, 1), "monthly", 2024, 40, 9, 360, None), (dt.date(2023, 1, 1), "annual", 2023, 15, 70, None, 900),
        (dt.date(2022, 1, 1), "annual", 2022, 3, 10, None, 30)], UNIFIED)


def test_recent_months_stand_beside_last_year(spark):
    rows = {r.period_type: tuple(r)[2:] for r in analyses.recent_performance(unified_rows(spark), AS_OF).collect()}
    assert rows == {"monthly": (30.0, 240.0, 7.5), "annual": (15.0, 900.0, 70.0)}


def test_years_sum_up_their_months(spark):
    rows = [tuple(r) for r in analyses.yearly_summary(unified_rows(spark), since_year=2023).collect()]
    assert rows == [(2023, 1, 10.0, 50.0, 15, 900), (2024, 2, 30.0, 240.0, None, None)]
