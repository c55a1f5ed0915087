"""Streaming daily paid revenue over charge records that arrive late, repeated or as newer versions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.upsert import BUCKET, merge_newest
from ..session import configure
from ..sources.staging import stage
from .common import file_stream, job_locations, run_to_completion, source_table

PARTIAL_SCHEMA = f"day date, paid_charges bigint, gross_cents bigint, refunded_cents bigint, {BUCKET} int"


def bucket_day_totals(current: DataFrame) -> DataFrame:
    """Paid charges and cents per key bucket and UTC day of a current-state charges table."""
    return (current.where(F.col("paid") == F.lit(True))
            .groupBy(BUCKET, utc_date("created").alias("day"))
            .agg(F.count(F.lit(1)).alias("paid_charges"), F.sum("amount_captured").alias("gross_cents"),
                 F.sum("amount_refunded").alias("refunded_cents")))


def stream_daily_revenue(spark: SparkSession, charges_path: str, checkpoint: str, state: str, result: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Maintain daily paid revenue as charge files arrive.

    Each batch is merged into the current-state charges table (newest version per id, bucketed by id). Only the
    buckets the batch touched are re-aggregated into per-bucket daily totals, which replace those buckets'
    partials; the daily result is the sum of the partials (at most buckets x days rows). A late record updates
    its day, a re-delivered copy changes nothing, and a newer version replaces the older one's contribution.
    Every write is idempotent, so a batch replayed after a restart leaves the same tables.
    """
    partials = f"{result}_partials"

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = merge_newest(stage(batch, "charges_view"), state)
        current = spark.read.parquet(state).where(F.col(BUCKET).isin(touched))
        totals = bucket_day_totals(current)
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
         .parquet(partials))
        # Touched buckets without paid charges any more lose their old partials.
        kept = {r[0] for r in totals.select(BUCKET).distinct().collect()}
        for bucket in sorted(set(touched) - kept):
            spark.createDataFrame([], PARTIAL_SCHEMA).drop(BUCKET).write.mode("overwrite").parquet(
                f"{partials}/{BUCKET}={bucket}")
        daily = (spark.read.schema(PARTIAL_SCHEMA).parquet(partials).groupBy("day")
                 .agg(F.sum("paid_charges").alias("paid_charges"), F.sum("gross_cents").alias("gross_cents"),
                      F.sum("refunded_cents").alias("refunded_cents"))
                 .withColumn("net_cents", F.col("gross_cents") - F.col("refunded_cents")))
        daily.write.mode("overwrite").parquet(result)

    query = (file_stream(spark, charges_path, "charges_view", files_per_batch).writeStream
             .foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)
    try:
        return spark.read.parquet(result)
    except AnalysisException:
        return spark.createDataFrame([], "day date, paid_charges bigint, gross_cents bigint, refunded_cents bigint, "
                                         "net_cents bigint")


def stream_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    where = job_locations(spark, source_dir, "daily_revenue")
    return stream_daily_revenue(spark, source_table(source_dir, "charges_view"), where["checkpoint"],
                                where["state"], where["result"])
