"""Credit reports: grants, usage, balances, tiers, churn risk, tenure, service efficiency and the dashboard.

None of these reads the clock. ``month`` is the start of the UTC month as a timestamp, except in the churn-risk
and tenure reports, where it is a date. Credits are doubles. Debits are assumed stored negative: a debit stored
positive lowers spend. Only usage reaches spend, so other debits (penalties) never reach the balance, and the
running balance starts at 0 at the user's first ledger month and is not carried through months without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_diff, month_start, round_half_away
from ..operators.credits import (
    SERVICE_TABLES, active_plan_months, is_grant, is_usage, ledger_with_event_kind, next_month_churn,
    service_unit_counts, video_mix,
)
from ..session import configure
from ..sources.sinks import write_table
from ..sources.staging import StagedTables


def monthly_credit_allocation(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Credits granted per user and month: ``user_id, month, credits_granted, plan_tier`` (tier ``Unknown``)."""
    ledger = ledger_with_event_kind(histories, events)
    return (ledger.where(is_grant()).groupBy("user_id", "month")
            .agg(F.sum("amount").alias("credits_granted"))
            .withColumn("plan_tier", F.lit("Unknown")))


def monthly_credit_usage(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Credits spent per user, month and service: ``user_id, month, service_type, credits_spent, usage_count``."""
    ledger = ledger_with_event_kind(histories, events)
    return (ledger.where(is_usage()).groupBy("user_id", "month", "service_type")
            .agg(F.sum(-F.col("amount")).alias("credits_spent"), F.count(F.lit(1)).alias("usage_count")))


def monthly_credit_balance(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Granted, spent, net change, running balance and share of the grant left, per user-month with activity.

    Equivalent to a full join of the allocation and usage reports on user and month, computed in one pass: one
    aggregation over the ledger with a grant and a usage branch, so the ledger is scanned and shuffled once.
    """
    ledger = ledger_with_event_kind(histories, events)
    grant, usage = is_grant(), is_usage()
    per_month = (ledger.where(grant | usage).groupBy("user_id", "month")
                 .agg(F.sum(F.when(grant, F.col("amount"))).alias("granted"),
                      F.sum(F.when(usage, -F.col("amount"))).alias("spent")))
    granted = F.coalesce(F.col("granted"), F.lit(0.0))
    spent = F.coalesce(F.col("spent"), F.lit(0.0))
    running = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    out = per_month.select("user_id", "month", granted.alias("credits_granted"), spent.alias("credits_spent"),
                           (granted - spent).alias("net_change"))
    pct = F.when(F.col("credits_granted") == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col("net_change") / F.col("credits_granted") * 100, 1))
    return out.select("*", F.sum("net_change").over(running).alias("cumulative_balance"),
                      pct.alias("pct_remaining"))


def usage_by_tier(usage: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Credits spent per plan tier and month, tiering usage by active subscriptions whose period starts that month.

    Each matching usage-subscription pair counts. Columns: ``plan_tier, month, sum_credits_spent``.
    """
    tiers = active_plan_months(subscriptions, plans, "current_period_start").where(F.col("plan_tier").isNotNull())
    per_user_month = usage.groupBy("user_id", "month").agg(F.sum("credits_spent").alias("spent"))
    return (per_user_month.join(tiers, ["user_id", "month"])
            .groupBy("plan_tier", "month").agg(F.sum("spent").alias("sum_credits_spent")))


def credit_allocation_vs_usage_by_plan(allocation: DataFrame, usage: DataFrame, subscriptions: DataFrame,
                                       plans: DataFrame, resolve_tier: bool = False) -> DataFrame:
    """Granted and spent credits and the share spent per plan tier and month.

    The allocation report's tier is always ``Unknown``, which no usage tier equals, so spend and share come out 0
    in every row. With ``resolve_tier=True`` allocations are tiered the way usage is, which gives real shares.
    """
    if resolve_tier:
        tiers = active_plan_months(subscriptions, plans, "current_period_start").where(
            F.col("plan_tier").isNotNull())
        allocation = allocation.drop("plan_tier").join(tiers, ["user_id", "month"])
    granted = allocation.groupBy("plan_tier", "month").agg(F.sum("credits_granted").alias("sum_credits_granted"))
    spend = usage_by_tier(usage, subscriptions, plans)
    joined = granted.join(spend, ["plan_tier", "month"], "left")
    spent = F.coalesce(F.col("sum_credits_spent"), F.lit(0.0))
    return joined.select(
        "plan_tier", "month", "sum_credits_granted", spent.alias("sum_credits_spent"),
        F.try_divide(spent, F.col("sum_credits_granted")).alias("_share"),
    ).select("plan_tier", "month", "sum_credits_granted", "sum_credits_spent",
             (F.col("_share") * 100).alias("pct_credits_spent"))


def credit_churn_risk(balance: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                      low_balance: float = 10.0) -> DataFrame:
    """Per user-month: end balance, plan tier, low-balance flag and whether a cancellation follows next month.

    Tier comes from active subscriptions whose period ends in the month. Several subscriptions or cancellations
    repeat a user-month, one row per match.
    """
    tiers = active_plan_months(subscriptions, plans, "current_period_end")
    rows = next_month_churn(
        balance.select("user_id", "month", F.col("cumulative_balance").alias("end_of_month_balance"))
        .join(tiers, ["user_id", "month"], "left"), subscriptions)
    return rows.select(
        "user_id", F.to_date("month").alias("month"), "end_of_month_balance", "plan_tier",
        (F.col("end_of_month_balance") < low_balance).alias("low_balance_flag"), "next_month_churn_flag")


def first_paid_months(charges: DataFrame) -> DataFrame:
    """UTC month (date) of each customer's first paid charge: ``user_id, first_paid_month``."""
    return (charges.where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull())
            .groupBy(F.col("customer").alias("user_id"))
            .agg(F.min(month_start("created")).alias("first_paid_month")))


def credit_usage_by_tenure(usage: DataFrame, charges: DataFrame) -> DataFrame:
    """Mean monthly spend per user by months since the user's first paid charge, and users per bucket."""
    per_user_month = usage.groupBy("user_id", F.to_date("month").alias("month")).agg(
        F.sum("credits_spent").alias("spent"))
    rows = per_user_month.join(first_paid_months(charges), "user_id").where(
        F.col("month") >= F.col("first_paid_month"))
    return (rows.groupBy("month", month_diff("month", "first_paid_month").cast("long").alias("tenure_in_months"))
            .agg(round_half_away(F.avg("spent"), 1).alias("avg_credits_spent"),
                 F.countDistinct("user_id").alias("num_users_in_bucket")))


def service_credit_efficiency(usage: DataFrame, service_tables: dict[str, DataFrame]) -> DataFrame:
    """Credits spent per unit produced, per service and month (NULL count and ratio without units)."""
    spend = usage.groupBy("service_type", "month").agg(F.sum("credits_spent").alias("total_credits_spent"))
    joined = spend.join(service_unit_counts(service_tables), ["service_type", "month"], "left")
    return joined.select("service_type", "month", "total_credits_spent", "service_count",
                         F.try_divide(F.col("total_credits_spent"), F.col("service_count")).alias(
                             "avg_credits_per_unit"))


def user_credit_trend_dashboard(balance: DataFrame, videos: DataFrame, subscriptions: DataFrame,
                                plans: DataFrame) -> DataFrame:
    """One wide row per user-month: tier, granted, spent, balance, video mix and next-month churn flag.

    Rows are the user-months of the allocation, balance, usage and video tables and of active subscriptions by
    period-end month; a user-month with several active subscriptions repeats once per subscription (and per
    matching plan row). Every allocation and usage user-month is a balance user-month, and the balance report
    carries the month's grants and spend, so the credit measures come from the balance report alone (one ledger
    scan). Those and the video counts, each unique per user-month, are unioned and aggregated once, then joined to
    the subscriptions and cancellations, instead of a chain of full joins that would reshuffle at every step.
    """
    zero = F.lit(0.0)
    counts = ("t", "f", "r", "o")
    credit_part = balance.select("user_id", "month", F.col("credits_granted").alias("g"),
                                 F.col("credits_spent").alias("s"), F.col("cumulative_balance").alias("b"),
                                 *[F.lit(0).cast("long").alias(c) for c in counts])
    video_part = video_mix(videos).select(
        "user_id", "month", zero.alias("g"), zero.alias("s"), zero.alias("b"),
        F.col("total_video_count").alias("t"), F.col("faceless_count").alias("f"),
        F.col("real_clone_count").alias("r"), F.col("other_video_count").alias("o"))
    measures = credit_part.unionByName(video_part).groupBy("user_id", "month").agg(
        F.sum("g").alias("credits_granted"), F.sum("s").alias("credits_spent"),
        F.sum("b").alias("cumulative_balance"), F.sum("t").alias("total_video_count"),
        F.sum("f").alias("faceless_count"), F.sum("r").alias("real_clone_count"),
        F.sum("o").alias("other_video_count"))
    tiers = active_plan_months(subscriptions, plans, "current_period_end")
    rows = next_month_churn(measures.join(tiers, ["user_id", "month"], "full"), subscriptions)
    return rows.select(
        "user_id", "month", "plan_tier",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("credits_granted", "credits_spent",
                                                             "cumulative_balance")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "total_video_count", "faceless_count", "real_clone_count", "other_video_count")],
        "next_month_churn_flag",
    )


# Job entry points ------------------------------------------------------------------------------------------

class CreditInputs:
    """Staged inputs of the credit reports, read from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        configure(spark)
        self.staged = StagedTables(spark, source_dir)
        self.histories = self.staged.credit_histories
        self.events = self.staged.credit_events

    def allocation(self) -> DataFrame:
        return monthly_credit_allocation(self.histories, self.events)

    def usage(self) -> DataFrame:
        return monthly_credit_usage(self.histories, self.events)

    def balance(self) -> DataFrame:
        return monthly_credit_balance(self.histories, self.events)


def monthly_credit_allocation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_table(CreditInputs(spark, source_dir).allocation(), "monthly_credit_allocation")


def monthly_credit_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_table(CreditInputs(spark, source_dir).usage(), "monthly_credit_usage")


def monthly_credit_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_table(CreditInputs(spark, source_dir).balance(), "monthly_credit_balance")


def credit_allocation_vs_usage_by_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = CreditInputs(spark, source_dir)
    df = credit_allocation_vs_usage_by_plan(c.allocation(), c.usage(), c.staged.subscriptions, c.staged.plans)
    return write_table(df, "credit_allocation_vs_usage_by_plan")


def credit_churn_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = CreditInputs(spark, source_dir)
    df = credit_churn_risk(c.balance(), c.staged.subscriptions, c.staged.plans)
    return write_table(df, "credit_churn_risk")


def credit_usage_by_tenure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = CreditInputs(spark, source_dir)
    return write_table(credit_usage_by_tenure(c.usage(), c.staged.charges_view), "credit_usage_by_tenure")


def service_credit_efficiency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = CreditInputs(spark, source_dir)
    tables = {name: c.staged[name] for name, _ in SERVICE_TABLES}
    return write_table(service_credit_efficiency(c.usage(), tables), "service_credit_efficiency")


def user_credit_trend_dashboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = CreditInputs(spark, source_dir)
    df = user_credit_trend_dashboard(c.balance(), c.staged.videos, c.staged.subscriptions, c.staged.plans)
    return write_table(df, "user_credit_trend_dashboard")
