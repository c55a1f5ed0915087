"""Customers as a growth team sees them: how new users get going, who pays how much, and which coupons bring them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import report_date
from ..functions.columns import month_start, ratio_pct, utc_date
from ..operators.credits import is_usage
from ..operators.ranking import newest_version
from ..operators.scores import score, score_cuts
from ..session import configure
from ..sources.sinks import write_working
from ..sources.staging import StagedTables

ACTIVATION_DAYS = 30
STEPS = ("linked_account", "made_video", "spent_credits", "paid")
VERSION = ("updated_at", "received_at")


def _midnight(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp")


def customer_rfm(charges: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and value of every paying customer's charges before ``as_of``, each scored from 1 to 5.

    Charges count once, at their newest version. A score says in which fifth of all customers this one is: those with
    more recent, more frequent or more valuable payments score higher, and equal figures score equally.
    """
    current = newest_version(charges.select("id", "amount_captured", "customer", "paid", "created", *VERSION)).where(
        (F.col("paid") == F.lit(True)) & F.col("customer").isNotNull() & (F.col("created") < _midnight(as_of)))
    customers = current.groupBy("customer").agg(
        F.date_diff(F.lit(as_of), utc_date(F.max("created"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("amount_captured", F.lit(0))).alias("monetary_cents"))
    # The figures are read twice, for the cuts and for the scores.
    customers = write_working(customers.withColumn("recency", -F.col("recency_days")), "customer-payments")
    cuts = score_cuts(customers, ["recency", "frequency", "monetary_cents"])
    return customers.select(
        "customer", "recency_days", "frequency", "monetary_cents",
        score("recency", cuts["recency"]).alias("recency_score"),
        score("frequency", cuts["frequency"]).alias("frequency_score"),
        score("monetary_cents", cuts["monetary_cents"]).alias("monetary_score"))


def signup_activation(users: DataFrame, social_accounts: DataFrame, videos: DataFrame, histories: DataFrame,
                      events: DataFrame, charges: DataFrame, as_of: dt.date, days: int = ACTIVATION_DAYS) -> DataFrame:
    """Per signup month, how many users did each activation step within ``days`` days of signing up.

    Only users whose ``days`` days are over by ``as_of`` count. The steps are independent of each other: linking an
    account, making a video, spending credits and paying.

    Activity of all four kinds is reduced to the first and last instant per user, step and day before it meets the
    signup time, which is exact because a window that is whole days long never starts and ends on one day. So an
    automation account with a third of all rows brings a row per step and day to the join.
    """
    usage = histories.join(events.where(is_usage("event_type")).select("credit_event_id"), "credit_event_id", "left_semi")
    sources = (
        ("linked_account", social_accounts, "user_id", "created_at_ts"), ("made_video", videos, "user_id", "created_at"),
        ("spent_credits", usage, "user_id", "created_at_ts"),
        ("paid", charges.where(F.col("paid") == F.lit(True)), "customer", "created"))
    activity = None
    for step, table, user, at in sources:
        rows = table.select(F.col(user).alias("user_id"), F.lit(step).alias("step"), F.col(at).alias("at"))
        activity = rows if activity is None else activity.unionByName(rows)
    activity = activity.where(F.col("at") < _midnight(as_of)).groupBy("user_id", "step", utc_date("at").alias("day")).agg(
        F.min("at").alias("earliest"), F.max("at").alias("latest"))

    signups = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("created_at_ts").alias("since"))
    signups = signups.withColumn("until", F.col("since") + F.make_dt_interval(F.lit(days))).where(
        F.col("until") <= _midnight(as_of))
    within = (F.col("latest") >= F.col("since")) & (F.col("earliest") < F.col("until"))
    done = signups.join(activity, "user_id").where(within).groupBy("user_id").agg(
        *[F.max(F.col("step") == step).alias(step) for step in STEPS])
    return (signups.join(done, "user_id", "left").groupBy(month_start("since").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("users"), *[F.count_if(F.col(step)).alias(step) for step in STEPS]))


def coupon_usage(coupons: DataFrame, users: DataFrame, charges: DataFrame) -> DataFrame:
    """Per coupon, unused ones included: users who registered with its code, how many paid, and their net revenue.

    Codes match whatever their case and outer blanks. Net revenue is captured less refunded cents over the newest
    versions of the users' paid charges; ``adoption_pct`` is the coupon's share of all users.
    """
    code = lambda name: F.lower(F.trim(name))
    people = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("promo_code").alias("promo_code"))
    cents = F.coalesce("amount_captured", F.lit(0)) - F.coalesce("amount_refunded", F.lit(0))
    spent = (newest_version(charges.select("id", "amount_captured", "amount_refunded", "customer", "paid", *VERSION))
             .where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull())
             .groupBy(F.col("customer").alias("user_id")).agg(F.sum(cents).alias("cents")))
    by_code = people.join(spent, "user_id", "left").groupBy(code("promo_code").alias("code_key")).agg(
        F.count(F.lit(1)).alias("users"), F.count("cents").alias("paying_users"), F.sum("cents").alias("cents"))
    everyone = people.agg(F.count(F.lit(1)).alias("everyone"))
    rows = coupons.withColumn("code_key", code("stripe_id")).join(by_code, "code_key", "left").crossJoin(
        F.broadcast(everyone))  # one row
    zero = F.lit(0).cast("long")
    return rows.select(
        F.col("id").alias("coupon_id"), F.col("stripe_id").alias("code"), F.coalesce("users", zero).alias("users"),
        F.coalesce("paying_users", zero).alias("paying_users"), F.coalesce("cents", zero).alias("net_revenue_cents"),
        ratio_pct(F.coalesce("users", zero), "everyone", 2).alias("adoption_pct"))


# Job entry points ------------------------------------------------------------------------------------------

def customer_rfm_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    return customer_rfm(StagedTables(spark, source_dir).charges_view, report_date(spark, as_of))


def signup_activation_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    s = StagedTables(spark, source_dir)
    return signup_activation(s.users, s.social_accounts, s.videos, s.credit_histories, s.credit_events, s.charges_view,
                             report_date(spark, as_of))


def coupon_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    s = StagedTables(spark, source_dir)
    return coupon_usage(s.coupons, s.users, s.charges_view)
