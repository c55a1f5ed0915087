"""Streaming jobs over the credit ledger: running user balances and low-balance alerts.

Ledger entries can arrive late and more than once. Entries are deduplicated by id across all batches (the
stream's state store keeps the ids seen), so a copy arriving at any time counts once and nothing is dropped for
lateness.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from ..operators.upsert import BUCKET, merge_newest
from ..session import configure
from .common import file_stream, job_locations, replace_result, run_to_completion, source_table

LOW_BALANCE = 10.0
ALERT_SCHEMA = "user_id string, ledger_id string, alerted_at timestamp, balance double"


def balance_aggregates(entries: DataFrame) -> DataFrame:
    """Per user: credits granted, spent, balance and distinct entries (entries already unique by id)."""
    return (entries.groupBy(F.col("user_id").cast("string").alias("user_id"))
            .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0.0)).alias("granted"),
                 F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0.0)).alias("spent"),
                 F.count(F.lit(1)).alias("entries"))
            .withColumn("balance", F.col("granted") - F.col("spent"))
            .select("user_id", "granted", "spent", "balance", "entries"))


def stream_credit_balance(spark: SparkSession, ledger_path: str, checkpoint: str, result: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep each user's granted, spent and balance current as ledger files arrive; returns the result table."""
    entries = file_stream(spark, ledger_path, "credit_histories", files_per_batch).dropDuplicates(["id"])
    query = (balance_aggregates(entries).writeStream.outputMode("complete")
             .foreachBatch(replace_result(result)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(result)


def running_balances(entries: DataFrame, keep: tuple[str, ...] = (), starts: DataFrame | None = None) -> DataFrame:
    """Running balance per user after each entry, in order of ``created_at`` then ``id``.

    Split by month so that one very large account is not sorted by a single task: month totals per user give each
    month's opening balance (a window over at most one row per month), then the running sum inside each
    user-month adds it. With ``starts`` (``user_id, from_month``) only those users' entries from that month on
    are returned, while the opening balances still count every earlier entry. Columns: ``user_id, id,
    created_at, amount, balance``.
    """
    rows = entries.select("user_id", "id", "created_at", "amount", *keep,
                          F.date_trunc("month", "created_at").alias("_month"))
    if starts is not None:
        rows = rows.join(starts, "user_id")
    months = rows.groupBy("user_id", "_month").agg(F.sum("amount").alias("_total"))
    before = Window.partitionBy("user_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = months.select("user_id", "_month", F.coalesce(F.sum("_total").over(before), F.lit(0.0)).alias("_open"))
    within = Window.partitionBy("user_id", "_month").orderBy("created_at", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    if starts is not None:
        rows = rows.where(F.col("_month") >= F.col("from_month"))
    return (rows.join(opening, ["user_id", "_month"])
            .select("user_id", "id", "created_at", "amount", *keep,
                    (F.col("_open") + F.sum("amount").over(within)).alias("balance")))


def low_balance_alerts(entries: DataFrame, threshold: float = LOW_BALANCE, keep: tuple[str, ...] = (),
                       starts: DataFrame | None = None) -> DataFrame:
    """Entries after which the running balance is below ``threshold`` while it was at least that before."""
    bal = running_balances(entries, keep, starts)
    crossed = (F.col("balance") < threshold) & ((F.col("balance") - F.col("amount")) >= threshold)
    return bal.where(crossed).select(F.col("user_id").cast("string").alias("user_id"),
                                     F.col("id").cast("string").alias("ledger_id"),
                                     F.col("created_at").alias("alerted_at"), "balance", *keep)


def stream_low_balance_alerts(spark: SparkSession, ledger_path: str, checkpoint: str, state: str, result: str,
                              files_per_batch: int | None = None, threshold: float = LOW_BALANCE) -> DataFrame:
    """Raise low-balance alerts as ledger files arrive, placing late entries by ``created_at``.

    Each batch is merged into an entry store bucketed by user (one row per ledger id). For each user with entries
    in the batch, alerts are recomputed from the month of that user's earliest new entry on (earlier alerts
    cannot change); the touched buckets of the alert table are then replaced with the kept and recomputed alerts.
    A late entry can add or remove alerts, and a replayed batch rewrites the same buckets.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        columns = batch.select("id", "user_id", "created_at", "amount", "updated_at")
        touched = merge_newest(columns, state, key="id", order=("updated_at",), bucket_by="user_id")
        # Only users with entries in this batch can gain or lose alerts, and only from their earliest new month.
        starts = columns.groupBy("user_id").agg(F.min(F.date_trunc("month", "created_at")).alias("from_month"))
        store = spark.read.parquet(state).where(F.col(BUCKET).isin(touched))
        fresh = low_balance_alerts(store, threshold, keep=(BUCKET,), starts=starts)
        try:
            previous = spark.read.schema(f"{ALERT_SCHEMA}, {BUCKET} int").parquet(result).where(
                F.col(BUCKET).isin(touched))
        except AnalysisException:
            previous = spark.createDataFrame([], f"{ALERT_SCHEMA}, {BUCKET} int")
        redone = starts.select(F.col("user_id").cast("string").alias("user_id"), "from_month")
        kept = (previous.join(redone, "user_id", "left")
                .where(F.col("from_month").isNull() | (F.col("alerted_at") < F.col("from_month")))
                .drop("from_month"))
        ensure_checkpoint_dir(spark)
        alerts = kept.unionByName(fresh).checkpoint()
        (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
         .parquet(result))
        # Touched buckets left without alerts lose their old ones: each gets an empty partition.
        cleared = set(touched) - {r[0] for r in alerts.select(BUCKET).distinct().collect()}
        for bucket in sorted(cleared):
            spark.createDataFrame([], ALERT_SCHEMA).write.mode("overwrite").parquet(f"{result}/{BUCKET}={bucket}")

    query = (file_stream(spark, ledger_path, "credit_histories", files_per_batch).writeStream
             .foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.schema(f"{ALERT_SCHEMA}, {BUCKET} int").parquet(result).drop(BUCKET)


# Job entry points ------------------------------------------------------------------------------------------

def stream_credit_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    where = job_locations(spark, source_dir, "credit_balance")
    return stream_credit_balance(spark, source_table(source_dir, "credit_histories"), where["checkpoint"],
                                 where["result"])


def stream_low_balance_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    where = job_locations(spark, source_dir, "low_balance_alerts")
    return stream_low_balance_alerts(spark, source_table(source_dir, "credit_histories"), where["checkpoint"],
                                     where["state"], where["result"])
