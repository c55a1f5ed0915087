"""Reporting periods, billing cycles and the labels and bands the reports assign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import _col, add_months_py

MONTH = "month"
YEAR = "year"

# Plan tier rule: monthly plans at or above this many cents are Pro, below it Basic; yearly plans Enterprise.
PRO_TIER_MIN_CENTS = 5000

# Tenure bands by whole months since the first paid charge, and the label for customers with none.
NO_PAID_CHARGES = "No Paid Charges"
TENURE_BANDS = ((6, "0-5 Months Tenure"), (12, "6-11 Months Tenure"), (24, "12-23 Months Tenure"))
TENURE_LAST_BAND = "24+ Months Tenure"
TENURE_LABELS = (NO_PAID_CHARGES, "0-5 Months Tenure", "6-11 Months Tenure", "12-23 Months Tenure",
                 TENURE_LAST_BAND)

# Trailing-twelve-month revenue tiers by dollars (upper bounds exclusive).
NO_LTM_REVENUE = "No LTM Revenue"
LTM_TIERS = ((100, "LTM Revenue < $100"), (500, "LTM Revenue $100-$499"), (1000, "LTM Revenue $500-$999"))
LTM_LAST_TIER = "LTM Revenue $1000+"
LTM_LABELS = (NO_LTM_REVENUE, "LTM Revenue < $100", "LTM Revenue $100-$499", "LTM Revenue $500-$999",
              LTM_LAST_TIER)

LIFECYCLE_STAGES = ("New", "Active", "Reactivated", "Churned", "Trial")


def period_start(as_of: dt.date, grain: str) -> dt.date:
    """First day of the month or year holding ``as_of``."""
    return dt.date(as_of.year, as_of.month, 1) if grain == MONTH else dt.date(as_of.year, 1, 1)


def shift_period(start: dt.date, grain: str, n: int) -> dt.date:
    return add_months_py(start, n if grain == MONTH else 12 * n)


def period_spine(spark: SparkSession, as_of: dt.date, grain: str, n: int) -> DataFrame:
    """The ``n`` complete months or years before the one holding ``as_of``, oldest first.

    One column ``period_start`` (date). Generated, so its size is ``n`` whatever the data.
    """
    p0 = period_start(as_of, grain)
    step = 1 if grain == MONTH else 12
    return spark.range(1, n + 1).select(
        F.add_months(F.lit(p0), (F.col("id") * -step).cast("int")).alias("period_start")
    ).orderBy("period_start")


def billing_cycle(interval: Column | str = "interval") -> Column:
    """``Monthly`` for plan interval month, ``Annual`` for year, otherwise the interval capitalised."""
    interval = _col(interval)
    return (F.when(interval == "month", F.lit("Monthly"))
            .when(interval == "year", F.lit("Annual"))
            .otherwise(F.initcap(interval)))


def coverage_length(interval: Column | str, interval_count: Column | str, grain: str) -> Column:
    """How many periods after its own a charge covers (both ends included; NULL covers nothing).

    Month grain: ``12 * interval_count`` for yearly plans, ``interval_count`` for monthly plans, else 1.
    Year grain: ``interval_count`` for yearly plans, else 1.
    """
    interval, count = _col(interval), _col(interval_count)
    if grain == MONTH:
        return (F.when(interval == "year", count * 12)
                .when(interval == "month", count)
                .otherwise(F.lit(1))).cast("long")
    return F.when(interval == "year", count).otherwise(F.lit(1)).cast("long")


def plan_tier(interval: Column | str = "interval", amount: Column | str = "amount") -> Column:
    """Pro, Basic, Enterprise or Other from a plan's interval and price.

    A monthly plan with NULL amount is Other, as is any interval other than month or year.
    """
    interval, amount = _col(interval), _col(amount)
    return (F.when((interval == "month") & (amount >= PRO_TIER_MIN_CENTS), F.lit("Pro"))
            .when((interval == "month") & (amount < PRO_TIER_MIN_CENTS), F.lit("Basic"))
            .when(interval == "year", F.lit("Enterprise"))
            .otherwise(F.lit("Other")))


def tenure_band(months: Column | str) -> Column:
    months = _col(months)
    expr = F.when(months.isNull(), F.lit(NO_PAID_CHARGES))
    for bound, label in TENURE_BANDS:
        expr = expr.when(months < bound, F.lit(label))
    return expr.otherwise(F.lit(TENURE_LAST_BAND))


def ltm_revenue_tier(dollars: Column | str) -> Column:
    dollars = _col(dollars)
    expr = F.when(dollars.isNull() | (dollars <= 0), F.lit(NO_LTM_REVENUE))
    for bound, label in LTM_TIERS:
        expr = expr.when(dollars < bound, F.lit(label))
    return expr.otherwise(F.lit(LTM_LAST_TIER))
