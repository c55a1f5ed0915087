"""Top row per group, and the rankings the reports use (primary subscription, latest invoice, newest version).

The top row of each group is taken with ``max`` over a struct whose leading fields encode the sort order. That is
an ordinary aggregate, so Spark combines it map-side before the shuffle: a customer holding a third of all rows
still sends one partial row per input partition, never its whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import plan_key
from ..functions.periods import plan_tier

# Status priority when picking a customer's primary subscription (lower wins); any other status ranks last.
PRIMARY_STATUS_ORDER = ("active", "trialing", "past_due")


def _order_fields(order: list[tuple[Column, bool]]) -> list[Column]:
    """Struct fields so that a larger struct sorts first: NULLs last, then by value."""
    fields = []
    for i, (expr, descending) in enumerate(order):
        fields.append(expr.isNotNull().alias(f"_k{i}_present"))
        fields.append((expr if descending else -expr).alias(f"_k{i}"))
    return fields


def first_by(df: DataFrame, group: list[str], order: list[tuple[Column, bool]], payload: list[str]) -> DataFrame:
    """Per group, the ``payload`` columns of the row that sorts first under ``order``.

    ``order`` is a list of ``(expression, descending)``; NULLs sort last either way. Ascending keys must be
    numeric. Payload columns break remaining ties, so the result is deterministic.
    """
    key = F.struct(*_order_fields(order), *[F.col(c).alias(f"_p_{c}") for c in payload])
    top = df.groupBy(*group).agg(F.max(key).alias("_top"))
    return top.select(*group, *[F.col("_top").getField(f"_p_{c}").alias(c) for c in payload])


def status_priority(status: Column | str = "status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    expr = F.when(F.lit(False), F.lit(0))
    for rank, name in enumerate(PRIMARY_STATUS_ORDER, start=1):
        expr = expr.when(status == name, F.lit(rank))
    return expr.otherwise(F.lit(len(PRIMARY_STATUS_ORDER) + 1))


def primary_subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Each customer's primary subscription row.

    Order: status (active, trialing, past_due, any other), then ``start_date``, ``created`` and ``id``
    descending. Columns: ``customer, subscription_id, status, plan_key, start_date, created``.
    """
    subs = subscriptions.where(F.col("customer").isNotNull()).select(
        "customer", F.col("id").alias("subscription_id"), "status", plan_key().alias("plan_key"),
        "start_date", "created", status_priority("status").alias("_priority"))
    return first_by(
        subs, ["customer"],
        [(F.col("_priority"), False), (F.col("start_date"), True), (F.col("created"), True),
         (F.col("subscription_id"), True)],
        ["subscription_id", "status", "plan_key", "start_date", "created"])


def primary_subscription(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Primary subscription per customer with its plan (left join: a plan key on two plan rows gives two rows).

    Columns: ``customer, subscription_id, status, plan_key, plan_name, billing_interval, plan_tier``.
    """
    plan_rows = plans.select(
        F.col("stripe_id").alias("plan_key"),
        F.coalesce("nickname", "stripe_id").alias("plan_name"),
        F.col("interval").alias("billing_interval"),
        plan_tier("interval", "amount").alias("plan_tier"))
    return primary_subscription_rows(subscriptions).join(plan_rows, "plan_key", "left").select(
        "customer", "subscription_id", "status", "plan_key", "plan_name", "billing_interval", "plan_tier")


def latest_invoice_country(invoices: DataFrame) -> DataFrame:
    """Each customer's country from its latest invoice that names one (``created`` then ``id`` descending).

    Columns: ``customer, account_country, invoice_id, invoice_created``.
    """
    rows = invoices.where(F.col("customer").isNotNull() & F.col("account_country").isNotNull()).select(
        "customer", "account_country", F.col("id").alias("invoice_id"), F.col("created").alias("invoice_created"))
    return first_by(rows, ["customer"], [(F.col("invoice_created"), True), (F.col("invoice_id"), True)],
                    ["account_country", "invoice_id", "invoice_created"])


def newest_version(df: DataFrame, key: str = "id", order: tuple[str, ...] = ("updated_at", "received_at")) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` columns (NULL lowest).

    Exact copies collapse. Remaining ties between different rows are broken by the whole row, so the pick is
    deterministic whatever the input order or partitioning.
    """
    rest = [c for c in df.columns if c != key]
    keyed = df.where(F.col(key).isNotNull())
    best = keyed.groupBy(key).agg(F.max(F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in rest])).alias("_top"))
    return best.select(key, *[F.col("_top").getField(c).alias(c) for c in rest]).select(*df.columns)
