"""Recurring-revenue reports: subscribers, collected revenue and revenue per subscriber by billing cycle.

One computation at two grains (month, year) and a lookback of ``n`` complete periods before ``as_of``:

1. The spine is the ``n`` periods before the one holding ``as_of``; empty periods appear with zeros.
2. Paid charges dated on or after the first spine period are attributed to every subscription-plan pair of
   their customer (see ``operators.attribution``).
3. A charge covers its own period through ``k`` periods later, both ends included. Subscribers of a period are
   the distinct covered customers with a Monthly plan, with an Annual plan, and with any plan.
4. Revenue is the captured amount in the charge's own period, once per subscription-plan pair, for charges
   before the current period. Total revenue is Monthly plus Annual only: weekly and daily plans count as
   subscribers but not as revenue.
5. ARPU is revenue over the matching subscriber count, 0 without subscribers.

Options (keyword arguments of the report functions): ``inclusive_end=False`` makes a charge cover ``k`` periods
instead of ``k + 1``, and ``primary_only=True`` attributes each charge to its customer's primary subscription only.

"MRR" on monthly rows is the cash collected in the month (annual payments are not spread), and "ARR" on annual
rows is twelve times the year's Monthly revenue plus its Annual revenue.

Reports come in a numeric form (counts as longs, money as whole dollars rounded half away from zero) that the
analyses read, and the display form the reporting tables hold (``1,234`` and ``$1,234`` strings).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import report_date
from ..functions.columns import (
    div_round_half_away_sql, format_count, format_dollars, month_from_index, python_month_index,
    year_start_from_year,
)
from ..functions.periods import MONTH, YEAR, period_start
from ..operators.attribution import attribute_charge_months, paid_charge_months, period_activity, plan_shapes
from ..operators.ordering import sort_bounded
from ..session import configure
from ..sources.sinks import write_table, write_working
from ..sources.staging import StagedTables

COUNT_METRICS = ("monthly_active_subscribers", "annual_active_subscribers", "total_active_subscribers")
MONEY_METRICS = ("monthly_revenue", "annual_revenue", "total_revenue", "monthly_arpu", "annual_arpu",
                 "total_arpu")
METRICS = COUNT_METRICS + MONEY_METRICS


def _bounds(as_of: dt.date, grain: str, n: int) -> tuple[int, int]:
    """(first spine period, current period) as month indexes or years."""
    p0 = period_start(as_of, grain)
    current = python_month_index(p0) if grain == MONTH else p0.year
    return current - n, current


def _first_month_index(as_of: dt.date, grain: str, n: int) -> int:
    first, _ = _bounds(as_of, grain, n)
    return first if grain == MONTH else first * 12


class RevenueInputs:
    """Charges attributed to plan shapes, built once and shared by every grain and lookback of one report.

    ``materialize`` writes the attribution to a working table and reads it back, so several reports built in separate
    jobs (the refresh builds three revenue reports and the lifecycle report) scan and shuffle the charges once.
    """

    def __init__(self, charges: DataFrame, subscriptions: DataFrame, plans: DataFrame, since_month_index: int,
                 inclusive_end: bool = True, primary_only: bool = False):
        self.since_month_index = since_month_index
        self.inclusive_end = inclusive_end
        self.attributed = attribute_charge_months(
            paid_charge_months(charges, since_month_index), plan_shapes(subscriptions, plans, primary_only))

    def materialize(self) -> "RevenueInputs":
        self.attributed = write_working(self.attributed, "revenue-attribution")
        return self

    @staticmethod
    def earliest_month_index(as_of: dt.date, months: int = 24, years: int = 5) -> int:
        """First month any of the revenue reports (and the 38-month lifecycle scan) reads."""
        return min(_first_month_index(as_of, MONTH, months), _first_month_index(as_of, YEAR, years),
                   _first_month_index(as_of, MONTH, 38))


def period_metrics(inputs: RevenueInputs, as_of: dt.date, grain: str, n: int) -> DataFrame:
    """Numeric metrics per spine period: ``period_start`` and the nine metrics, plus cents for ARR."""
    first, current = _bounds(as_of, grain, n)
    since = first if grain == MONTH else first * 12
    if since < inputs.since_month_index:
        raise ValueError("revenue inputs were built with a later lookback than requested")
    attributed = inputs.attributed.where(F.col("month_idx") >= since)
    # At most one row per spine period, so broadcasting it to the spine is bounded by ``n``.
    activity = F.broadcast(period_activity(attributed, grain, first, current - 1, inputs.inclusive_end))
    spark = attributed.sparkSession
    spine = spark.range(first, current, numPartitions=1).select(F.col("id").cast("int").alias("period"))
    joined = spine.join(activity, "period", "left")
    start = month_from_index("period") if grain == MONTH else year_start_from_year("period")
    base = joined.select(
        start.alias("period_start"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(a) for c, a in (
            ("monthly_subscribers", "ms"), ("annual_subscribers", "ys"), ("total_subscribers", "ts"),
            ("monthly_cents", "mc"), ("annual_cents", "yc"))])
    dollars = lambda cents: div_round_half_away_sql(cents, "100")
    arpu = lambda cents, subs: f"CASE WHEN {subs} > 0 THEN {div_round_half_away_sql(cents, f'{subs} * 100')} ELSE 0L END"
    # One SQL projection: parsed once on the JVM rather than assembled from many column calls.
    return base.selectExpr(
        "period_start",
        "ms AS monthly_active_subscribers", "ys AS annual_active_subscribers", "ts AS total_active_subscribers",
        f"{dollars('mc')} AS monthly_revenue", f"{dollars('yc')} AS annual_revenue",
        f"{dollars('mc + yc')} AS total_revenue",
        f"{arpu('mc', 'ms')} AS monthly_arpu", f"{arpu('yc', 'ys')} AS annual_arpu",
        f"{arpu('mc + yc', 'ts')} AS total_arpu",
        f"{dollars('mc * 12 + yc')} AS annual_recurring_revenue",
    )


def format_metrics(df: DataFrame, columns=METRICS) -> DataFrame:
    """Display form: counts like ``1,234`` and whole dollars like ``$1,234``; other columns unchanged."""
    out = []
    for name in df.columns:
        if name in COUNT_METRICS and name in columns:
            out.append(format_count(name).alias(name))
        elif name in columns or name in ("monthly_mrr", "annual_recurring_revenue"):
            out.append(format_dollars(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def monthly_subscription_mrr(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date,
                             months: int = 12, formatted: bool = True,
                             inputs: RevenueInputs | None = None, **options) -> DataFrame:
    """Subscribers, revenue and ARPU by billing cycle for each of the last ``months`` complete months."""
    inputs = inputs or RevenueInputs(charges, subscriptions, plans, _first_month_index(as_of, MONTH, months),
                                     **options)
    df = period_metrics(inputs, as_of, MONTH, months).select(
        F.col("period_start").alias("month"), *METRICS)
    df = format_metrics(df) if formatted else df
    return sort_bounded(df, "month")


def annual_subscription_mrr(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date,
                            years: int = 5, formatted: bool = True,
                            inputs: RevenueInputs | None = None, **options) -> DataFrame:
    """Subscribers, revenue and ARPU by billing cycle for each of the last ``years`` complete years."""
    inputs = inputs or RevenueInputs(charges, subscriptions, plans, _first_month_index(as_of, YEAR, years),
                                     **options)
    df = period_metrics(inputs, as_of, YEAR, years).select(F.col("period_start").alias("year"), *METRICS)
    df = format_metrics(df) if formatted else df
    return sort_bounded(df, "year")


UNIFIED_COLUMNS = ("period_start", "period_type", "period_year", "period_month", *METRICS, "monthly_mrr",
                   "annual_recurring_revenue")


def subscription_mrr_unified(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date,
                             months: int = 24, years: int = 5, formatted: bool = True,
                             inputs: RevenueInputs | None = None, **options) -> DataFrame:
    """Monthly rows (last ``months`` months) and annual rows (last ``years`` years) in one table.

    ``monthly_mrr`` is the total revenue on monthly rows and ``annual_recurring_revenue`` is
    ``12 * Monthly + Annual`` revenue on annual rows; each is NULL on the other row type. Both grains read one
    attribution of the charges, so the charge scan and its shuffles run once.
    """
    since = min(_first_month_index(as_of, MONTH, months), _first_month_index(as_of, YEAR, years))
    inputs = inputs or RevenueInputs(charges, subscriptions, plans, since, **options)
    monthly = period_metrics(inputs, as_of, MONTH, months).select(
        "period_start", F.lit("monthly").alias("period_type"),
        F.year("period_start").cast("long").alias("period_year"),
        F.month("period_start").cast("long").alias("period_month"),
        *METRICS,
        F.col("total_revenue").alias("monthly_mrr"),
        F.lit(None).cast("long").alias("annual_recurring_revenue"))
    annual = period_metrics(inputs, as_of, YEAR, years).select(
        "period_start", F.lit("annual").alias("period_type"),
        F.year("period_start").cast("long").alias("period_year"),
        F.lit(None).cast("long").alias("period_month"),
        *METRICS,
        F.lit(None).cast("long").alias("monthly_mrr"),
        "annual_recurring_revenue")
    df = monthly.unionByName(annual)
    df = format_metrics(df) if formatted else df
    return sort_bounded(df, "period_type", "period_start")


# Job entry points: read the raw tables of a source folder, build the report, replace its reporting table.

def _revenue_sources(spark: SparkSession, source_dir: str):
    configure(spark)
    staged = StagedTables(spark, source_dir)
    return staged.charges_view, staged.subscriptions, staged.plans


def monthly_subscription_mrr_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    df = monthly_subscription_mrr(*_revenue_sources(spark, source_dir), report_date(spark, as_of))
    return sort_bounded(write_table(df, "monthly_subscription_mrr"), "month")


def annual_subscription_mrr_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    df = annual_subscription_mrr(*_revenue_sources(spark, source_dir), report_date(spark, as_of))
    return sort_bounded(write_table(df, "annual_subscription_mrr"), "year")


def subscription_mrr_unified_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    df = subscription_mrr_unified(*_revenue_sources(spark, source_dir), report_date(spark, as_of))
    return sort_bounded(write_table(df, "subscription_mrr_unified"), "period_type", "period_start")


def charge_coverage_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators.attribution import charge_coverage_months
    return charge_coverage_months(*_revenue_sources(spark, source_dir))
