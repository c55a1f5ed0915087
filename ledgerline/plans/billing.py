"""Billing reports beyond the recurring-revenue marts: daily revenue, payment failures, cohorts, trials, status
counts, revenue by plan tier, the customer profile and the dense credit balance.

These definitions are this library's own. Where charge or subscription rows repeat as older versions, these
reports read each record at its newest version (greatest ``updated_at``, then ``received_at``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import report_date
from ..functions.columns import (
    add_months_py, month_from_index, month_index, month_start, plan_key, python_month_index, ratio_pct, utc_date,
)
from ..functions.periods import MONTH, period_spine, period_start, plan_tier
from ..operators.churn import churn_events
from ..operators.ranking import newest_version, primary_subscription
from ..session import configure
from ..sources.staging import StagedTables
from .credits import monthly_credit_balance
from .customers import customer_lifetime_value, customer_segmentation
from .revenue import subscription_mrr_unified

TRIAL_GRACE_DAYS = 7
# Columns that order the versions of a record.
VERSION = ("updated_at", "received_at")


def daily_paid_revenue(charges: DataFrame) -> DataFrame:
    """Paid charges, gross, refunded and net cents per UTC day, each charge at its newest version."""
    current = newest_version(charges.select("id", "amount_captured", "amount_refunded", "paid", "created", *VERSION))
    current = current.where(F.col("paid") == F.lit(True))
    return (current.groupBy(utc_date("created").alias("day"))
            .agg(F.count(F.lit(1)).alias("paid_charges"),
                 F.sum("amount_captured").alias("gross_cents"),
                 F.sum("amount_refunded").alias("refunded_cents"))
            .withColumn("net_cents", F.col("gross_cents") - F.col("refunded_cents")))


def monthly_refund_summary(charges: DataFrame) -> DataFrame:
    """Per UTC month of the charge: paid charges, how many were refunded (fully or partly), the refund rate in
    percent to 2 decimals, and captured and refunded cents, each charge at its newest version."""
    paid = newest_version(charges.select("id", "amount_captured", "amount_refunded", "paid", "created", *VERSION))
    paid = paid.where(F.col("paid") == F.lit(True))
    refunded = F.coalesce(F.col("amount_refunded"), F.lit(0)) > 0
    return (paid.groupBy(month_start("created").alias("month"))
            .agg(F.count(F.lit(1)).alias("paid_charges"), F.count_if(refunded).alias("refunded_charges"),
                 F.sum("amount_captured").alias("captured_cents"), F.sum("amount_refunded").alias("refunded_cents"))
            .select("month", "paid_charges", "refunded_charges",
                    ratio_pct("refunded_charges", "paid_charges", 2).alias("refund_rate"),
                    "captured_cents", "refunded_cents"))


RECOVERY_DAYS = 7
CHURN_RATE_MONTHS = 12


def monthly_churn_rate(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date,
                       months: int = CHURN_RATE_MONTHS) -> DataFrame:
    """Customer churn rate for each of the last ``months`` complete months.

    Subscribers at the start of a month are the total active subscribers of the month before, as the unified
    recurring-revenue report counts them (24-month lookback); churned customers are distinct customers with a
    canceled subscription whose ``canceled_at`` falls in the month. The rate is churned * 100 / subscribers at
    start, to 2 decimals, NULL without subscribers.
    """
    unified = subscription_mrr_unified(charges, subscriptions, plans, as_of, formatted=False)
    starts = unified.where(F.col("period_type") == "monthly").select(
        F.add_months("period_start", 1).alias("month"),
        F.col("total_active_subscribers").alias("subscribers_at_start"))
    m0 = period_start(as_of, MONTH)
    churned = (churn_events(subscriptions, add_months_py(m0, -months), m0)
               .groupBy(F.col("churn_month").alias("month")).agg(F.countDistinct("customer").alias("churned")))
    spine = period_spine(charges.sparkSession, as_of, MONTH, months).select(F.col("period_start").alias("month"))
    rows = spine.join(F.broadcast(starts), "month", "left").join(F.broadcast(churned), "month", "left")
    return rows.select(
        "month", F.coalesce("subscribers_at_start", F.lit(0)).cast("long").alias("subscribers_at_start"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned_customers"),
        ratio_pct(F.coalesce("churned", F.lit(0)), "subscribers_at_start", 2).alias("churn_rate"))


def failed_payment_recovery(charges: DataFrame, days: int = RECOVERY_DAYS) -> DataFrame:
    """Per UTC month of the failure: failed charges and how many the customer recovered with a paid charge after
    the failure and within ``days`` days, with the recovery rate in percent to 2 decimals.

    Failed charges are distinct ids at their newest version with ``paid`` false and a customer. Each failure is
    expanded into the days of its recovery window and joined to paid charges on ``(customer, day)``, so a
    customer with very many charges is split by day rather than landing on one task.
    """
    newest = newest_version(charges.select("id", "customer", "paid", "created", *VERSION))
    failed = newest.where((F.col("paid") == F.lit(False)) & F.col("customer").isNotNull()).select(
        F.col("id").alias("failed_id"), "customer", F.col("created").alias("failed_at"),
        (F.col("created") + F.make_interval(days=F.lit(days))).alias("window_end"))
    window_days = failed.select("failed_id", "customer", "failed_at", "window_end", F.explode(F.sequence(
        utc_date("failed_at"), utc_date("window_end"))).alias("day"))
    paid = charges.where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull()).select(
        "customer", utc_date("created").alias("day"), "created")
    recovered = (window_days.join(paid, ["customer", "day"])
                 .where((F.col("created") > F.col("failed_at")) & (F.col("created") <= F.col("window_end")))
                 .select("failed_id").distinct().withColumn("recovered", F.lit(True)))
    rows = failed.join(recovered, "failed_id", "left")
    return (rows.groupBy(month_start("failed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("failed_charges"), F.count_if(F.col("recovered")).alias("recovered"))
            .withColumn("recovery_pct", ratio_pct("recovered", "failed_charges", 2)))


def payment_failure_summary(charges: DataFrame) -> DataFrame:
    """Monthly attempts, failures, failure rate and most common failure code, each charge at its newest version."""
    current = newest_version(charges.select("id", "paid", "failure_code", "created", *VERSION)).select(
        month_start("created").alias("month"), "paid", "failure_code")
    totals = current.groupBy("month").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("paid") == F.lit(False)).alias("failed"))
    codes = (current.where((F.col("paid") == F.lit(False)) & F.col("failure_code").isNotNull())
             .groupBy("month", "failure_code").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("month").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "failure_code")).alias("top"))
             .select("month", F.col("top.failure_code").alias("top_failure_code")))
    return totals.join(codes, "month", "left").select(
        "month", "attempts", "failed", ratio_pct("failed", "attempts", 2).alias("failure_rate"),
        "top_failure_code")


def cohort_retention(charges: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each first-payment monthly cohort still paying ``k`` months later (last paid month >= cohort+k).

    Customers reduce to ``(cohort, last - cohort)``; retained counts are a running sum over that tenure from the
    longest down, so no customer is expanded month by month.
    """
    current = python_month_index(period_start(as_of, MONTH))
    paid = charges.where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull()
                         & (F.col("created") < F.lit(period_start(as_of, MONTH)).cast("timestamp")))
    spans = paid.groupBy("customer").agg(month_index(F.min("created")).alias("cohort"),
                                         month_index(F.max("created")).alias("last"))
    by_tenure = spans.groupBy("cohort", (F.col("last") - F.col("cohort")).alias("tenure")).agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = by_tenure.groupBy("cohort").agg(F.sum("customers").alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.lit(current - 1) - F.col("cohort")).cast("int"))).alias("k"))
    at_least = Window.partitionBy("cohort").orderBy(F.col("tenure").desc())
    retained = by_tenure.select("cohort", F.col("tenure").alias("k"),
                                F.sum("customers").over(at_least).alias("retained"))
    # For k between two recorded tenures the retained count is the one of the next recorded tenure above k.
    joined = grid.join(retained, ["cohort", "k"], "left")
    fill = Window.partitionBy("cohort").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("retained", F.coalesce(F.last("retained", ignorenulls=True).over(fill), F.lit(0)))
    return joined.select(
        month_from_index("cohort").alias("cohort_month"), F.col("k").cast("long").alias("months_since"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("retained").cast("long").alias("retained_customers"),
        ratio_pct("retained", "cohort_size", 2).alias("retention_pct"))


def trial_conversion(subscriptions: DataFrame, charges: DataFrame, grace_days: int = TRIAL_GRACE_DAYS) -> DataFrame:
    """Trials started per month and how many converted to a paid charge by ``grace_days`` after the trial end.

    A trial converts when its customer has a paid charge at or after ``trial_start`` and before
    ``trial_end + grace_days``. Trials are expanded into the days they span and joined to paid charges on
    ``(customer, day)``, so a customer with very many charges is split by day instead of landing on one task.
    """
    current = newest_version(subscriptions.select("id", "customer", "trial_start", "trial_end", *VERSION))
    trials = current.where(F.col("trial_start").isNotNull() & F.col("trial_end").isNotNull()
                           & (F.col("trial_start") < F.col("trial_end"))).select(
        F.col("id").alias("trial_id"), "customer", "trial_start",
        (F.col("trial_end") + F.make_interval(days=F.lit(grace_days))).alias("window_end"))
    days = trials.select("trial_id", "customer", "trial_start", "window_end", F.explode(F.sequence(
        utc_date("trial_start"), utc_date("window_end"))).alias("day"))
    paid = charges.where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull()).select(
        "customer", utc_date("created").alias("day"), "created")
    converted = (days.join(paid, ["customer", "day"])
                 .where((F.col("created") >= F.col("trial_start")) & (F.col("created") < F.col("window_end")))
                 .select("trial_id").distinct().withColumn("converted", F.lit(True)))
    rows = trials.join(converted, "trial_id", "left")
    return (rows.groupBy(month_start("trial_start").alias("trial_month"))
            .agg(F.count(F.lit(1)).alias("trials"), F.count_if(F.col("converted")).alias("converted"))
            .withColumn("conversion_pct", ratio_pct("converted", "trials", 2)))


def subscription_status_counts(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Current subscriptions and customers per status and plan tier (``Unmatched`` without a plan)."""
    current = newest_version(subscriptions.select("id", "customer", "status", "plan_data", *VERSION)).select(
        "id", "customer", "status", plan_key().alias("plan_key"))
    tiers = plans.select(F.col("stripe_id").alias("plan_key"), plan_tier("interval", "amount").alias("plan_tier"))
    rows = current.join(tiers, "plan_key", "left").withColumn(
        "plan_tier", F.coalesce("plan_tier", F.lit("Unmatched")))
    return rows.groupBy("status", "plan_tier").agg(F.countDistinct("id").alias("subscriptions"),
                                                   F.countDistinct("customer").alias("customers"))


def plan_tier_monthly_revenue(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly collected cents and paying customers per plan tier of each customer's primary subscription.

    Charges are summed per customer and month before they meet the tier map, so each customer contributes one
    row per month to the join.
    """
    tiers = primary_subscription(subscriptions, plans).where(F.col("plan_tier").isNotNull()).groupBy(
        "customer").agg(F.min("plan_tier").alias("plan_tier"))
    paid = (charges.where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull())
            .groupBy("customer", month_start("created").alias("month"))
            .agg(F.sum("amount_captured").alias("cents")))
    rows = paid.join(tiers, "customer", "left").withColumn("plan_tier", F.coalesce("plan_tier", F.lit("Unassigned")))
    return rows.groupBy("month", "plan_tier").agg(F.sum("cents").alias("revenue_cents"),
                                                  F.count(F.lit(1)).alias("paying_customers"))


def customer_360(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, charges: DataFrame,
                 invoices: DataFrame, histories: DataFrame, events: DataFrame, videos: DataFrame,
                 as_of: dt.date) -> DataFrame:
    """One profile row per billing customer id: segments, lifetime value, latest credit balance and videos."""
    segments = customer_segmentation(customers, subscriptions, plans, charges, invoices, as_of)
    # Several segmentation rows for one id (repeated customer rows, a plan key on two plans): smallest plan name.
    seg = segments.groupBy("customer_id").agg(F.min(F.struct(
        "segment_plan_name", "segment_customer_tenure", "ltm_revenue", "segment_geo_country")).alias("s")).select(
        "customer_id", "s.segment_plan_name", "s.segment_customer_tenure", "s.ltm_revenue", "s.segment_geo_country")
    ltv = customer_lifetime_value(charges).select(F.col("customer").alias("customer_id"), "lifetime_value")
    balance = monthly_credit_balance(histories, events).where(
        F.col("month") < F.lit(as_of).cast("timestamp"))
    latest = balance.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.max(F.struct("month", "cumulative_balance")).alias("b")).select(
        "customer_id", F.col("b.cumulative_balance").alias("latest_credit_balance"))
    made = (videos.where(F.col("created_at") < F.lit(as_of).cast("timestamp"))
            .groupBy(F.col("user_id").alias("customer_id")).agg(F.countDistinct("id").alias("videos")))
    ids = customers.select(F.col("id").alias("customer_id")).distinct()
    out = (ids.join(seg, "customer_id", "left").join(ltv, "customer_id", "left")
           .join(latest, "customer_id", "left").join(made, "customer_id", "left"))
    return out.select("customer_id", "segment_plan_name", "segment_customer_tenure", "ltm_revenue",
                      "segment_geo_country", F.coalesce("lifetime_value", F.lit(0.0)).alias("lifetime_value"),
                      "latest_credit_balance", F.coalesce("videos", F.lit(0)).cast("long").alias("videos"))


def dense_monthly_balance(balance: DataFrame) -> DataFrame:
    """Every month of each user's span in the balance report, months without rows carrying the balance."""
    rows = balance.select("user_id", month_index("month").alias("idx"), "net_change")
    spans = rows.groupBy("user_id").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    grid = spans.select("user_id", F.explode(F.sequence("lo", "hi")).alias("idx"))
    dense = grid.join(rows, ["user_id", "idx"], "left").withColumn(
        "net_change", F.coalesce("net_change", F.lit(0.0)))
    running = Window.partitionBy("user_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("user_id", month_from_index("idx").alias("month"), "net_change",
                        F.sum("net_change").over(running).alias("balance"))


# Job entry points ------------------------------------------------------------------------------------------

def _staged(spark: SparkSession, source_dir: str) -> StagedTables:
    configure(spark)
    return StagedTables(spark, source_dir)


def daily_paid_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_paid_revenue(_staged(spark, source_dir).charges_view)


def monthly_churn_rate_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _staged(spark, source_dir)
    return monthly_churn_rate(s.charges_view, s.subscriptions, s.plans, report_date(spark, as_of))


def failed_payment_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return failed_payment_recovery(_staged(spark, source_dir).charges_view)


def monthly_refund_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_refund_summary(_staged(spark, source_dir).charges_view)


def payment_failure_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_failure_summary(_staged(spark, source_dir).charges_view)


def cohort_retention_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return cohort_retention(_staged(spark, source_dir).charges_view, report_date(spark, as_of))


def trial_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return trial_conversion(s.subscriptions, s.charges_view)


def subscription_status_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return subscription_status_counts(s.subscriptions, s.plans)


def plan_tier_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return plan_tier_monthly_revenue(s.charges_view, s.subscriptions, s.plans)


def customer_360_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _staged(spark, source_dir)
    return customer_360(s.customers_view, s.subscriptions, s.plans, s.charges_view, s.invoices_view,
                        s.credit_histories, s.credit_events, s.videos, report_date(spark, as_of))


def dense_monthly_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return dense_monthly_balance(monthly_credit_balance(s.credit_histories, s.credit_events))
