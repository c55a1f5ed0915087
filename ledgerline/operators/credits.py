"""Steps on the credit ledger shared by the credit reports.

The ledger is the largest table and one internal account holds about a tenth of it, so every step aggregates by
user and month (combined map-side) before any join, and the event-kind catalog is broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_start_ts, plan_key
from ..functions.periods import plan_tier

USAGE = "usage"
CREDIT = "credit"


def ledger_with_event_kind(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Staged ledger rows inner-joined to their event kind (NULL or unknown event ids drop).

    Columns: ``user_id, month (timestamp), service_type, amount, entry_type, kind``.
    """
    kinds = events.select(F.col("credit_event_id"), F.col("event_type").alias("kind"))
    return histories.join(kinds, "credit_event_id").select(
        "user_id", month_start_ts("created_at_ts").alias("month"), F.col("creditable_type").alias("service_type"),
        "amount", F.col("credit_history_event_type").alias("entry_type"), "kind")


def is_grant(entry_type="entry_type", amount="amount", kind="kind"):
    """A grant: ledger type exactly ``credit``, positive amount, event kind other than ``usage`` (NULL drops)."""
    return (F.col(entry_type) == CREDIT) & (F.col(amount) > 0) & (F.col(kind) != USAGE)


def is_usage(kind="kind"):
    """Usage: event kind exactly ``usage``; the ledger's own credit/debit type is not consulted."""
    return F.col(kind) == USAGE


def active_plan_months(subscriptions: DataFrame, plans: DataFrame, anchor: str) -> DataFrame:
    """Active subscriptions keyed by the UTC month of ``anchor`` with their plan tier.

    One row per subscription row and matching plan row; tier is NULL when the plan key matches no plan.
    Columns: ``user_id, month (timestamp), plan_tier``.
    """
    subs = subscriptions.where(F.col("status") == "active").select(
        F.col("customer").alias("user_id"), month_start_ts(anchor).alias("month"), plan_key().alias("plan_key"))
    tiers = plans.select(F.col("stripe_id").alias("plan_key"), plan_tier("interval", "amount").alias("plan_tier"))
    return subs.join(tiers, "plan_key", "left").select("user_id", "month", "plan_tier")


def cancellation_months(subscriptions: DataFrame) -> DataFrame:
    """Canceled subscription rows with a cancellation time, keyed by its UTC month: ``user_id, churn_month``."""
    return subscriptions.where((F.col("status") == "canceled") & F.col("canceled_at").isNotNull()).select(
        F.col("customer").alias("user_id"), month_start_ts("canceled_at").alias("churn_month"))


def next_month_churn(rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Left-join user-month rows (``user_id``, ``month`` timestamp) to cancellations in the following month.

    Each matching cancellation makes its own row; ``next_month_churn_flag`` is never NULL.
    """
    churn = cancellation_months(subscriptions).select(
        "user_id", F.add_months(F.col("churn_month"), -1).cast("timestamp").alias("month"),
        F.lit(True).alias("_churn"))
    return (rows.join(churn, ["user_id", "month"], "left")
            .withColumn("next_month_churn_flag", F.coalesce(F.col("_churn"), F.lit(False))).drop("_churn"))


def video_mix(videos: DataFrame) -> DataFrame:
    """Videos per user and UTC month by type: total, faceless, real_clone and other non-NULL types."""
    t = F.col("type")
    return (videos.select("user_id", month_start_ts("created_at").alias("month"), "type")
            .groupBy("user_id", "month")
            .agg(F.count(F.lit(1)).alias("total_video_count"),
                 F.count_if(t == "faceless").alias("faceless_count"),
                 F.count_if(t == "real_clone").alias("real_clone_count"),
                 F.count_if(~t.isin("faceless", "real_clone")).alias("other_video_count")))


# The three service tables whose rows count as units produced, with the service name the ledger uses for each.
SERVICE_TABLES = (("facelesses", "faceless"), ("real_clones", "real_clone"), ("captions", "caption"))


def service_unit_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per service and UTC month across the service tables: ``service_type, month, service_count``."""
    parts = [tables[name].select(F.lit(service).alias("service_type"),
                                 month_start_ts("created_at").alias("month"))
             for name, service in SERVICE_TABLES]
    units = parts[0]
    for part in parts[1:]:
        units = units.unionByName(part)
    return units.groupBy("service_type", "month").agg(F.count(F.lit(1)).alias("service_count"))
