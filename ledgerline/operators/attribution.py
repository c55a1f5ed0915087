"""Attribute paid charges to their customers' subscription plans and expand the periods they cover.

The revenue and lifecycle reports join each paid charge to **every** subscription row of its customer and then to
every plan row whose ``stripe_id`` is the subscription's plan key, so revenue is multiplied by the number of
matching subscription-plan pairs and a charge whose customer has none is dropped.

Joined as written, a customer holding a third of all charges would put a third of the rows on one join key and
one task. Both sides are reduced before the join instead:

- subscriptions become *plan shapes*: one row per customer and distinct ``(interval, interval_count)`` with the
  number ``n`` of subscription-plan pairs of that shape;
- paid charges become one row per customer and month with the cents summed.

Revenue is then ``cents * n`` and coverage ignores ``n``; a customer contributes at most one row per active month
and shape to the join, however many charges it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import int_div, month_from_index, month_index, plan_key
from ..functions.periods import MONTH, billing_cycle, coverage_length
from .ranking import primary_subscription_rows


def plan_shapes(subscriptions: DataFrame, plans: DataFrame, primary_only: bool = False) -> DataFrame:
    """Per customer: each distinct plan shape among its subscription-plan pairs and how many pairs have it.

    With ``primary_only`` only the customer's primary subscription counts, so revenue is no longer multiplied by
    the number of subscriptions. Columns: ``customer, interval, interval_count, billing_cycle, n``.
    """
    if primary_only:
        subs = primary_subscription_rows(subscriptions).select("customer", "plan_key")
    else:
        subs = subscriptions.where(F.col("customer").isNotNull()).select("customer", plan_key().alias("plan_key"))
    plan_rows = plans.where(F.col("stripe_id").isNotNull()).select(
        F.col("stripe_id").alias("plan_key"), "interval", "interval_count")
    return (subs.join(plan_rows, "plan_key")
            .groupBy("customer", "interval", "interval_count")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("billing_cycle", billing_cycle("interval")))


def paid_charge_months(charges: DataFrame, since_month_index: int | None = None,
                       before_month_index: int | None = None) -> DataFrame:
    """Paid charges summed per customer and UTC month: ``customer, month_idx, cents, charges``.

    ``cents`` is NULL when every charge of the month has NULL ``amount_captured``; such months still count as
    covered.
    """
    paid = charges.where((F.col("paid") == F.lit(True)) & F.col("customer").isNotNull()).select(
        "customer", month_index("created").alias("month_idx"), "amount_captured")
    if since_month_index is not None:
        paid = paid.where(F.col("month_idx") >= since_month_index)
    if before_month_index is not None:
        paid = paid.where(F.col("month_idx") < before_month_index)
    return paid.groupBy("customer", "month_idx").agg(
        F.sum("amount_captured").alias("cents"), F.count(F.lit(1)).alias("charges"))


def attribute_charge_months(charge_months: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join customer-months of paid charges to the customer's plan shapes (inner: unmatched charges drop)."""
    return charge_months.join(shapes, "customer")


def covered_periods(attributed: DataFrame, grain: str, first: int | None = None, last: int | None = None,
                    inclusive_end: bool = True) -> DataFrame:
    """One row per attributed customer-month and period it covers: ``customer, billing_cycle, period``.

    At month grain ``period`` is a month index; at year grain it is a year. A charge covers its own period
    through ``k`` periods later (both ends included unless ``inclusive_end`` is False); NULL or negative ``k``
    covers nothing. ``first``/``last`` clip the expansion to a reporting window before exploding, so a long
    plan never produces rows outside it.
    """
    start = F.col("month_idx") if grain == MONTH else int_div(F.col("month_idx"), F.lit(12))
    k = coverage_length("interval", "interval_count", grain)
    end = start + k - (0 if inclusive_end else 1)
    lo = start if first is None else F.greatest(start, F.lit(first))
    hi = end if last is None else F.least(end, F.lit(last))
    span = F.when(k.isNotNull() & (lo <= hi), F.sequence(lo.cast("int"), hi.cast("int")))
    return attributed.select("customer", "billing_cycle", F.explode(span).alias("period"))


def period_activity(attributed: DataFrame, grain: str, first: int, last: int,
                    inclusive_end: bool = True) -> DataFrame:
    """Subscribers and collected cents per period in ``[first, last]``, in one pass over the attributed charges.

    Each attributed customer-month is expanded into the periods it covers (clipped to the window) plus its own
    period, which carries its revenue even when the plan covers nothing (NULL or negative ``k``). Grouping by
    period and customer gives each customer's cycle flags and cents, and a second grouping by period counts and
    sums them, so the charge scan, the join to plan shapes and both aggregations are shared by subscribers and
    revenue. Columns: ``period, monthly_subscribers, annual_subscribers, total_subscribers, monthly_cents,
    annual_cents``.
    """
    start = F.col("month_idx") if grain == MONTH else int_div(F.col("month_idx"), F.lit(12))
    k = coverage_length("interval", "interval_count", grain)
    end = start + k - (0 if inclusive_end else 1)
    covers = k.isNotNull() & (end >= start)
    lo = F.greatest(start, F.lit(first))
    hi = F.least(F.when(covers, end).otherwise(start), F.lit(last))
    rows = attributed.select(
        "customer", "billing_cycle", start.alias("own"), covers.alias("covers"),
        (F.col("cents") * F.col("n")).alias("cents"),
        F.explode(F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int")))).alias("period"))
    cycle, own_period = F.col("billing_cycle"), F.col("period") == F.col("own")
    per_customer = rows.groupBy("period", "customer").agg(
        F.max(F.col("covers") & (cycle == "Monthly")).alias("is_monthly"),
        F.max(F.col("covers") & (cycle == "Annual")).alias("is_annual"),
        F.max("covers").alias("is_covered"),
        F.sum(F.when(own_period & (cycle == "Monthly"), F.col("cents"))).alias("monthly_cents"),
        F.sum(F.when(own_period & (cycle == "Annual"), F.col("cents"))).alias("annual_cents"))
    return per_customer.groupBy("period").agg(
        F.count_if(F.col("is_monthly")).alias("monthly_subscribers"),
        F.count_if(F.col("is_annual")).alias("annual_subscribers"),
        F.count_if(F.col("is_covered")).alias("total_subscribers"),
        F.sum("monthly_cents").alias("monthly_cents"),
        F.sum("annual_cents").alias("annual_cents"))


def charge_coverage_months(charges: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Every paid charge expanded into the months it covers under each of its customer's subscription plans.

    Unlike the report path this keeps one row per charge, subscription-plan pair and month, so it is the
    detailed (and larger) form: ``charge_id, customer, billing_cycle, covered_month, amount_cents``.
    """
    paid = charges.where(F.col("paid") == F.lit(True)).select(
        F.col("id").alias("charge_id"), "customer", month_index("created").alias("month_idx"),
        F.col("amount_captured").alias("amount_cents"))
    subs = subscriptions.select("customer", plan_key().alias("plan_key"))
    plan_rows = plans.select(F.col("stripe_id").alias("plan_key"), "interval", "interval_count")
    pairs = subs.join(plan_rows, "plan_key")
    joined = paid.join(pairs, "customer")
    k = coverage_length("interval", "interval_count", MONTH)
    span = F.when(k.isNotNull() & (k >= 0), F.sequence(F.col("month_idx"), (F.col("month_idx") + k).cast("int")))
    return joined.select(
        "charge_id", "customer", billing_cycle("interval").alias("billing_cycle"),
        F.explode(span).alias("idx"), "amount_cents",
    ).select("charge_id", "customer", "billing_cycle", month_from_index("idx").alias("covered_month"),
             "amount_cents")
