"""Analyses over the revenue and churn reports: growth, shares, mixes, ratios and summaries.

They read the numeric form of the reports (counts as longs, money and ARPU as whole dollars), never the display
strings, and divide with a zero guard. Percentages of whole numbers are rounded exactly, half away from zero.
The period comparisons use a window over the report's own rows (at most 24), so a single partition is fine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import report_date
from ..functions.columns import div_round_half_away, ratio_pct
from ..operators.ordering import sort_bounded
from ..session import configure
from ..sources.staging import StagedTables
from .customers import TOTAL_LABEL, customer_churn_analysis
from .revenue import annual_subscription_mrr, monthly_subscription_mrr, subscription_mrr_unified

MRR_GROWTH_SINCE = dt.date(2023, 1, 1)
BILLING_PREFERENCE_SINCE = dt.date(2022, 1, 1)
ANNUAL_SHARE_SINCE = dt.date(2023, 1, 1)
MONTHLY_ARPU_SINCE = dt.date(2024, 1, 1)
YEARLY_SUMMARY_SINCE_YEAR = 2022


def _growth_pct(current, previous, decimals=None):
    """``(current - previous) / previous * 100``; NULL when previous is NULL or 0; optionally rounded."""
    if decimals is None:
        return F.try_divide((current - previous).cast("double"), previous.cast("double")) * 100
    return F.when(previous != 0, ratio_pct(current - previous, previous, decimals))


def _monthly(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("period_type") == "monthly")


def _annual(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("period_type") == "annual")


def recurring_revenue_overview(unified: DataFrame) -> DataFrame:
    """All periods with total subscribers, revenue, ARPU and one recurring figure (MRR monthly, ARR annual)."""
    recurring = F.when(F.col("period_type") == "monthly", F.col("monthly_mrr")).otherwise(
        F.col("annual_recurring_revenue"))
    return unified.select("period_start", "period_type", "total_active_subscribers", "total_revenue",
                          "total_arpu", recurring.alias("recurring_revenue"))


def mrr_growth(unified: DataFrame, since: dt.date = MRR_GROWTH_SINCE) -> DataFrame:
    """Month-over-month MRR growth from ``since`` in percent to 2 decimals; the filter applies before the lag."""
    kept = _monthly(unified).where(F.col("period_start") >= F.lit(since))
    prev = F.lag("monthly_mrr").over(Window.orderBy("period_start"))
    return kept.select(F.col("period_start").alias("month"), "total_active_subscribers", "monthly_mrr",
                       prev.alias("prev_month_mrr")).select(
        "*", _growth_pct(F.col("monthly_mrr"), F.col("prev_month_mrr"), 2).alias("mrr_growth_pct"))


def arr_growth(unified: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Year-over-year ARR growth over the annual rows, in percent (to 2 decimals unless ``decimals=None``)."""
    prev = F.lag("annual_recurring_revenue").over(Window.orderBy("period_year"))
    return _annual(unified).select("period_year", "total_active_subscribers", "annual_recurring_revenue",
                                   "total_arpu", prev.alias("prev_year_arr")).select(
        "*", _growth_pct(F.col("annual_recurring_revenue"), F.col("prev_year_arr"), decimals).alias(
            "arr_growth_pct"))


def billing_cycle_preference(unified: DataFrame, since: dt.date = BILLING_PREFERENCE_SINCE) -> DataFrame:
    """Share of all subscribers on annual and on monthly billing, per period from ``since``."""
    return unified.where(F.col("period_start") >= F.lit(since)).select(
        "period_year", "period_type", "monthly_active_subscribers", "annual_active_subscribers",
        "total_active_subscribers",
        ratio_pct("annual_active_subscribers", "total_active_subscribers", 2).alias("annual_subscriber_pct"),
        ratio_pct("monthly_active_subscribers", "total_active_subscribers", 2).alias("monthly_subscriber_pct"))


def revenue_mix(unified: DataFrame) -> DataFrame:
    """Share of revenue from monthly and from annual plans, per period with revenue."""
    return unified.where(F.col("total_revenue") > 0).select(
        "period_start", "period_type", "monthly_revenue", "annual_revenue", "total_revenue",
        ratio_pct("monthly_revenue", "total_revenue", 2).alias("monthly_revenue_pct"),
        ratio_pct("annual_revenue", "total_revenue", 2).alias("annual_revenue_pct"))


def arpu_comparison(unified: DataFrame) -> DataFrame:
    """Annual-plan ARPU over monthly-plan ARPU to 2 decimals, per period with subscribers."""
    both = (F.col("annual_arpu") > 0) & (F.col("monthly_arpu") > 0)
    ratio = (div_round_half_away(F.col("annual_arpu") * 100, F.col("monthly_arpu")) / 100.0).cast("double")
    return unified.where(F.col("total_active_subscribers") > 0).select(
        "period_start", "period_type", "monthly_arpu", "annual_arpu", "total_arpu",
        F.when(both, ratio).alias("annual_to_monthly_arpu_ratio"))


def recent_performance(unified: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Means over monthly rows from ``as_of`` minus ``months`` (not truncated) beside last year's annual row."""
    cutoff = F.add_months(F.lit(as_of), -months)
    recent = _monthly(unified).where(F.col("period_start") >= cutoff).agg(
        F.avg("total_active_subscribers").alias("avg_subscribers"), F.avg("monthly_mrr").alias("avg_mrr"),
        F.avg("total_arpu").alias("avg_arpu")).select(
        F.lit(f"Recent {months} Months").alias("time_period"), F.lit("monthly").alias("period_type"),
        "avg_subscribers", "avg_mrr", "avg_arpu")
    last_year = as_of.year - 1
    annual = _annual(unified).where(F.col("period_year") == last_year).select(
        F.lit(str(last_year)).alias("time_period"), F.lit("annual").alias("period_type"),
        F.col("total_active_subscribers").cast("double").alias("avg_subscribers"),
        F.col("annual_recurring_revenue").cast("double").alias("avg_mrr"),
        F.col("total_arpu").cast("double").alias("avg_arpu"))
    return recent.unionByName(annual)


def yearly_summary(unified: DataFrame, since_year: int = YEARLY_SUMMARY_SINCE_YEAR) -> DataFrame:
    """Per calendar year: monthly-row count and means beside the annual row's subscribers and ARR."""
    monthly = F.col("period_type") == "monthly"
    annual = F.col("period_type") == "annual"
    return (unified.where(F.col("period_year") >= since_year).groupBy("period_year")
            .agg(F.count_if(monthly).alias("months_in_year"),
                 F.avg(F.when(monthly, F.col("total_active_subscribers"))).alias("avg_monthly_subscribers"),
                 F.avg(F.when(monthly, F.col("monthly_mrr"))).alias("avg_monthly_mrr"),
                 F.max(F.when(annual, F.col("total_active_subscribers"))).alias("annual_subscribers"),
                 F.max(F.when(annual, F.col("annual_recurring_revenue"))).alias("annual_arr"))
            .transform(lambda df: sort_bounded(df, "period_year")))


def churn_trend(churn: DataFrame) -> DataFrame:
    """Monthly rows of the churn report (no total), newest first."""
    return churn.where(F.col("churn_month") != TOTAL_LABEL).select(
        "churn_month", "churned_customers_count", "total_churned_value", "avg_customer_value",
        "payment_failure_churn_pct", "voluntary_churn_pct").transform(
        lambda df: sort_bounded(df, F.col("churn_month").desc()))


def churn_reason_rates(churn: DataFrame) -> DataFrame:
    """Payment-failure and voluntary churn rates per month with churn, to 1 decimal."""
    return churn.where((F.col("churn_month") != TOTAL_LABEL) & (F.col("churned_customers_count") > 0)).select(
        "churn_month", "payment_failure_churns", "voluntary_churns", "churned_customers_count",
        ratio_pct("payment_failure_churns", "churned_customers_count", 1).alias("payment_failure_rate"),
        ratio_pct("voluntary_churns", "churned_customers_count", 1).alias("voluntary_churn_rate"))


def mrr_trend(unified: DataFrame) -> DataFrame:
    """Unrounded month-over-month MRR change over every monthly row."""
    prev = F.lag("monthly_mrr").over(Window.orderBy("period_start"))
    return _monthly(unified).select(F.col("period_start").alias("month"), "total_active_subscribers",
                                    "monthly_mrr", prev.alias("prev_month_mrr")).select(
        "*", _growth_pct(F.col("monthly_mrr"), F.col("prev_month_mrr")).alias("mrr_growth_pct"))


def arr_trend(unified: DataFrame) -> DataFrame:
    """Unrounded year-over-year ARR change over the annual rows."""
    return arr_growth(unified, decimals=None)


def annual_plan_share(unified: DataFrame, since: dt.date = ANNUAL_SHARE_SINCE) -> DataFrame:
    """Annual-plan subscribers among monthly plus annual subscribers, per period from ``since``.

    Weekly and daily subscribers are outside this denominator, unlike ``billing_cycle_preference``.
    """
    both = F.col("monthly_active_subscribers") + F.col("annual_active_subscribers")
    return unified.where(F.col("period_start") >= F.lit(since)).select(
        "period_year", "period_type", "monthly_active_subscribers", "annual_active_subscribers",
        ratio_pct("annual_active_subscribers", both, 2).alias("annual_subscriber_pct"))


def monthly_arpu_trend(monthly: DataFrame, since: dt.date = MONTHLY_ARPU_SINCE) -> DataFrame:
    """Monthly-plan revenue per monthly subscriber, unrounded, per month from ``since``."""
    return monthly.where(F.col("month") >= F.lit(since)).select(
        "month", "total_active_subscribers", "total_revenue",
        F.try_divide(F.col("monthly_revenue").cast("double"), F.col("monthly_active_subscribers").cast("double"))
        .alias("monthly_arpu"))


def annual_revenue_growth(annual: DataFrame) -> DataFrame:
    """Unrounded year-over-year change of total revenue over the yearly rows."""
    prev = F.lag("total_revenue").over(Window.orderBy("year"))
    return annual.select("year", "total_active_subscribers", "total_revenue", "total_arpu",
                         prev.alias("prev_year_revenue")).select(
        "*", _growth_pct(F.col("total_revenue"), F.col("prev_year_revenue")).alias("revenue_growth_pct"))


# Job entry points ------------------------------------------------------------------------------------------

def _inputs(spark: SparkSession, source_dir: str):
    configure(spark)
    s = StagedTables(spark, source_dir)
    return s.charges_view, s.subscriptions, s.plans


def _unified(spark, source_dir, as_of):
    return subscription_mrr_unified(*_inputs(spark, source_dir), report_date(spark, as_of), formatted=False)


def _churn(spark, source_dir, as_of):
    charges, subs, _ = _inputs(spark, source_dir)
    return customer_churn_analysis(charges, subs, report_date(spark, as_of))


def recurring_revenue_overview_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return recurring_revenue_overview(_unified(spark, source_dir, as_of))


def mrr_growth_job(spark: SparkSession, source_dir: str, as_of=None, since=MRR_GROWTH_SINCE) -> DataFrame:
    return mrr_growth(_unified(spark, source_dir, as_of), since)


def arr_growth_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return arr_growth(_unified(spark, source_dir, as_of))


def billing_cycle_preference_job(spark: SparkSession, source_dir: str, as_of=None,
                                 since=BILLING_PREFERENCE_SINCE) -> DataFrame:
    return billing_cycle_preference(_unified(spark, source_dir, as_of), since)


def revenue_mix_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_mix(_unified(spark, source_dir, as_of))


def arpu_comparison_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return arpu_comparison(_unified(spark, source_dir, as_of))


def recent_performance_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    day = report_date(spark, as_of)
    return recent_performance(_unified(spark, source_dir, day), day)


def yearly_summary_job(spark: SparkSession, source_dir: str, as_of=None,
                       since_year=YEARLY_SUMMARY_SINCE_YEAR) -> DataFrame:
    return yearly_summary(_unified(spark, source_dir, as_of), since_year)


def churn_trend_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return churn_trend(_churn(spark, source_dir, as_of))


def churn_reason_rates_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return churn_reason_rates(_churn(spark, source_dir, as_of))


def mrr_trend_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return mrr_trend(_unified(spark, source_dir, as_of))


def arr_trend_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return arr_trend(_unified(spark, source_dir, as_of))


def annual_plan_share_job(spark: SparkSession, source_dir: str, as_of=None, since=ANNUAL_SHARE_SINCE) -> DataFrame:
    return annual_plan_share(_unified(spark, source_dir, as_of), since)


def monthly_arpu_trend_job(spark: SparkSession, source_dir: str, as_of=None,
                           since=MONTHLY_ARPU_SINCE) -> DataFrame:
    monthly = monthly_subscription_mrr(*_inputs(spark, source_dir), report_date(spark, as_of), formatted=False)
    return monthly_arpu_trend(monthly, since)


def annual_revenue_growth_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    annual = annual_subscription_mrr(*_inputs(spark, source_dir), report_date(spark, as_of), formatted=False)
    return annual_revenue_growth(annual)


# Default parameters of the analyses, as their reference SQL takes them.
REFERENCE_PARAMS = {
    "mrr_growth": {"since": MRR_GROWTH_SINCE},
    "billing_cycle_preference": {"since": BILLING_PREFERENCE_SINCE},
    "annual_plan_share": {"since": ANNUAL_SHARE_SINCE},
    "monthly_arpu_trend": {"since": MONTHLY_ARPU_SINCE},
    "yearly_summary": {"since_year": YEARLY_SUMMARY_SINCE_YEAR},
}
