"""Recurring revenue explained: what moved it from month to month, and how the revenue report departs from cash.

``mrr_movements`` works on contracts, not on cash: every subscription is worth its plan's price per month while it is
live at a month's end. A subscription's life is two change events, one that adds its value and one that takes it away, so
the work grows with the number of subscriptions and not with customers times months.

``revenue_report_reconciliation`` works on cash: the revenue report reads every delivered charge row and counts it
once per subscription-plan pair of its customer, and the reconciliation names each of these effects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import report_date
from ..functions.columns import div_round_half_away, month_from_index, month_index, plan_key, python_month_index
from ..functions.periods import MONTH, period_start
from ..operators.attribution import plan_shapes
from ..operators.ordering import sort_bounded
from ..operators.ranking import newest_version
from ..session import configure
from ..sources.staging import StagedTables

MONTHS = 24
VERSION = ("updated_at", "received_at")
MOVEMENTS = ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")


def monthly_price(plans: DataFrame) -> DataFrame:
    """What one unit of each plan is worth a month, as a fraction: ``plan_key, amount, months``.

    A key on several plan rows counts by the newest one. ``months`` is NULL for plans billed by the week or day.
    """
    newest = newest_version(plans.select("stripe_id", "amount", "interval", "interval_count", "updated_at"),
                            "stripe_id", ("updated_at",))
    months = (F.when(F.col("interval") == "month", F.col("interval_count"))
              .when(F.col("interval") == "year", F.col("interval_count") * 12))
    return newest.select(F.col("stripe_id").alias("plan_key"), "amount", months.alias("months"))


def mrr_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Net change of each customer's monthly recurring cents at each month's end: ``customer, month_idx, change``.

    A subscription is live at a month's end ``e`` (the next month's first instant) if it started before ``e``, its trial
    ended by ``e``, it was not canceled before ``e`` and it is not ``incomplete``. Its value is amount times quantity
    (NULL is 1) over the months of its plan's interval, rounded half away from zero.
    """
    current = newest_version(subscriptions.select(
        "id", "customer", "status", "quantity", "plan_data", "start_date", "trial_end", "canceled_at", *VERSION))
    value = div_round_half_away(F.col("amount") * F.coalesce("quantity", F.lit(1)), F.col("months"))
    # A month's end is numbered by its month; instants inside month m come before end m and after end m - 1.
    on_the_first = F.date_trunc("month", "trial_end") == F.col("trial_end")
    trial_over = month_index("trial_end") - on_the_first.cast("int")
    started = current.where((F.col("status") != "incomplete") & F.col("start_date").isNotNull())
    lives = started.withColumn("plan_key", plan_key()).join(monthly_price(plans), "plan_key").select(
        "customer", value.alias("value"),
        F.greatest(month_index("start_date"), trial_over).alias("first"),
        month_index("canceled_at").alias("gone"))
    lives = lives.where((F.col("value") != 0)
                        & (F.col("gone").isNull() | (F.col("first") < F.col("gone"))))
    events = lives.select("customer", F.explode(F.array(
        F.struct(F.col("first").alias("month_idx"), F.col("value").alias("change")),
        F.struct(F.col("gone").alias("month_idx"), (-F.col("value")).alias("change")))).alias("event"))
    return (events.select("customer", "event.*").where(F.col("month_idx").isNotNull())
            .groupBy("customer", "month_idx").agg(F.sum("change").alias("change")).where(F.col("change") != 0))


def mrr_movements(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date, months: int = MONTHS) -> DataFrame:
    """Opening and closing recurring cents of each of the last ``months`` full months, and what moved them.

    A customer that rises from 0 is new, or reactivated if it ever paid before; other rises are expansion, falls are
    contraction, and a fall to 0 is churned. All are positive cents, so opening + new + reactivated + expansion
    - contraction - churned = closing.
    """
    current = python_month_index(period_start(as_of, MONTH))
    changes = mrr_changes(subscriptions, plans).where(F.col("month_idx") < current)
    # A customer has at most one row a month here, however many subscriptions it holds.
    so_far = Window.partitionBy("customer").orderBy("month_idx").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("customer").orderBy("month_idx").rowsBetween(Window.unboundedPreceding, -1)
    steps = changes.withColumn("after", F.sum("change").over(so_far))
    steps = steps.withColumn("before", F.col("after") - F.col("change")).withColumn(
        "paid_before", F.coalesce(F.max("after").over(before), F.lit(0)) > 0)
    change, rises = F.col("change"), F.col("change") > 0
    kind = (F.when((F.col("before") <= 0) & rises, F.when(F.col("paid_before"), "reactivated_mrr").otherwise("new_mrr"))
            .when(rises, "expansion_mrr").when(F.col("after") <= 0, "churned_mrr").otherwise("contraction_mrr"))
    first = current - months
    # All earlier movements together are the first month's opening.
    moved = (steps.select(F.greatest("month_idx", F.lit(first - 1)).alias("month_idx"), kind.alias("kind"), "change")
             .groupBy("month_idx").agg(F.sum("change").alias("net"), *[
                 F.sum(F.when(F.col("kind") == name, F.abs(change))).alias(name) for name in MOVEMENTS]))
    spine = changes.sparkSession.range(first - 1, current, numPartitions=1).select(
        F.col("id").cast("int").alias("month_idx"))
    # At most ``months`` + 1 rows from here on.
    rows = spine.join(F.broadcast(moved), "month_idx", "left")
    until = Window.orderBy("month_idx").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("closing_mrr", F.coalesce(F.sum("net").over(until), zero)).withColumn(
        "opening_mrr", F.col("closing_mrr") - F.coalesce("net", zero))
    return sort_bounded(rows.where(F.col("month_idx") >= first).select(
        month_from_index("month_idx").alias("month"), "opening_mrr",
        *[F.coalesce(name, zero).alias(name) for name in MOVEMENTS], "closing_mrr"), "month")


def revenue_report_reconciliation(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date,
                                  months: int = MONTHS) -> DataFrame:
    """From cash collected to the revenue report's total, in cents, for each of the last ``months`` full months.

    ``collected_cents`` counts each paid charge once, at its newest version. The report adds charges that were delivered
    repeatedly (``repeated_cents``), leaves out those without a subscription-plan pair (``unmatched_cents``) or with
    pairs of weekly, daily or unknown plans only (``other_cycle_cents``), and counts a charge once for every monthly or
    annual pair of its customer (``multiplied_cents`` is what the second and further pairs add):
    collected + repeated - unmatched - other_cycle + multiplied = reported.

    Charge rows are summed per customer and month before they meet the customer's pairs, as in the report itself.
    """
    current = python_month_index(period_start(as_of, MONTH))
    first = current - months
    paid = charges.where(F.col("paid") == F.lit(True)).select(
        "id", "customer", month_index("created").alias("month_idx"),
        F.coalesce("amount_captured", F.lit(0)).alias("cents"), *VERSION).where(
        F.col("month_idx").between(first, current - 1))
    counts = F.col("interval").isin("month", "year")
    pairs = plan_shapes(subscriptions, plans).groupBy("customer").agg(
        F.coalesce(F.sum(F.when(counts, F.col("n"))), F.lit(0)).alias("n"))
    rows = (paid.groupBy("customer", "month_idx").agg(F.sum("cents").alias("cents"))
            .join(pairs, "customer", "left"))
    cents, n = F.col("cents"), F.col("n")
    delivered = rows.groupBy("month_idx").agg(
        F.sum("cents").alias("all_cents"), F.sum(F.when(n.isNull(), cents)).alias("unmatched_cents"),
        F.sum(F.when(n == 0, cents)).alias("other_cycle_cents"),
        F.sum(F.when(n > 1, cents * (n - 1))).alias("multiplied_cents"), F.sum(cents * n).alias("reported_cents"))
    collected = newest_version(paid).groupBy("month_idx").agg(F.sum("cents").alias("collected_cents"))
    spine = charges.sparkSession.range(first, current, numPartitions=1).select(
        F.col("id").cast("int").alias("month_idx"))
    joined = spine.join(F.broadcast(delivered), "month_idx", "left").join(F.broadcast(collected), "month_idx", "left")
    filled = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return sort_bounded(joined.select(
        month_from_index("month_idx").alias("month"), filled("collected_cents").alias("collected_cents"),
        (filled("all_cents") - filled("collected_cents")).alias("repeated_cents"),
        *[filled(c).alias(c) for c in ("unmatched_cents", "other_cycle_cents", "multiplied_cents", "reported_cents")]),
        "month")


# Job entry points ------------------------------------------------------------------------------------------

def mrr_movements_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    s = StagedTables(spark, source_dir)
    return mrr_movements(s.subscriptions, s.plans, report_date(spark, as_of))


def revenue_report_reconciliation_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    s = StagedTables(spark, source_dir)
    return revenue_report_reconciliation(s.charges_view, s.subscriptions, s.plans, report_date(spark, as_of))
