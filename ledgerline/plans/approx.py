"""Fast dashboard figures: approximate distinct users and spend percentiles, and the top credit spenders.

The approximate aggregates are mergeable sketches (HyperLogLog++ for distinct counts, a quantile summary for
percentiles), so they combine map-side and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..session import configure
from ..sources.staging import StagedTables
from .credits import monthly_credit_usage

# Relative standard deviation of the distinct-user sketch; three deviations stay within a 5% error.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (0.5, 0.9, 0.99)
TOP_SPENDERS = 100


def approx_monthly_active_users(histories: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users with any ledger row per UTC month."""
    return (histories.groupBy(month_start("created_at_ts").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate")))


def approx_spend_percentiles(usage: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly per-user spend per service, with exact counts."""
    q = F.percentile_approx("credits_spent", list(PERCENTILES), accuracy)
    return (usage.groupBy("service_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("service_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_credit_spenders(usage: DataFrame, k: int = TOP_SPENDERS) -> DataFrame:
    """The ``k`` users who spent the most credits (ties by user id as text), ranked from 1.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its best ``k``), so only ``k`` rows per
    partition travel; the final rank is a window over those ``k`` rows.
    """
    per_user = usage.groupBy("user_id").agg(F.sum("credits_spent").alias("credits_spent"),
                                            F.sum("usage_count").alias("usage_count"))
    order = [F.col("credits_spent").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "user_id",
                      "credits_spent", F.col("usage_count").cast("long").alias("usage_count"))


def _staged(spark: SparkSession, source_dir: str) -> StagedTables:
    configure(spark)
    return StagedTables(spark, source_dir)


def approx_monthly_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_monthly_active_users(_staged(spark, source_dir).credit_histories)


def approx_spend_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return approx_spend_percentiles(monthly_credit_usage(s.credit_histories, s.credit_events))


def top_credit_spenders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return top_credit_spenders(monthly_credit_usage(s.credit_histories, s.credit_events))
