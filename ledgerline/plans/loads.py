"""Loads that keep state across runs: current-state upserts, the subscription status history and the incremental
ledger load.

State lives under ``config.durable_dir`` (the cluster's shared checkpoint folder), keyed by the source folder so
that loads of different sources never mix.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import durable_dir, source_key
from ..operators.upsert import merge_newest, read_current
from ..session import configure
from ..sources.raw import table_path
from ..sources.sinks import write_table
from ..sources.staging import StagedTables, stage
from ..streaming.common import file_stream


def upsert_batches(batches: list[DataFrame], path: str, key: str = "id") -> DataFrame:
    """Merge batches in order into the current-state table at ``path`` and return the table."""
    spark = batches[0].sparkSession
    for batch in batches:
        merge_newest(batch, path, key)
    return read_current(spark, path)


def subscription_status_history(subscriptions: DataFrame) -> DataFrame:
    """Validity intervals of each subscription's status, from its distinct snapshots ordered by ``updated_at``.

    A snapshot opens an interval when it is the subscription's first or its status differs from the previous
    snapshot's (NULL equal to NULL); the interval lasts until the next one opens. Snapshots without
    ``updated_at`` are ignored. Each subscription has exactly one current (open-ended) row.
    """
    versions = (subscriptions.where(F.col("updated_at").isNotNull() & F.col("id").isNotNull())
                .select(F.col("id").alias("subscription_id"), "customer", "status", "updated_at").distinct())
    by_time = Window.partitionBy("subscription_id").orderBy("updated_at", "status", "customer")
    prev = F.lag("status").over(by_time)
    first = F.row_number().over(by_time) == 1
    opened = versions.withColumn("_opens", first | ~prev.eqNullSafe(F.col("status"))).where(F.col("_opens"))
    nxt = F.lead("updated_at").over(Window.partitionBy("subscription_id").orderBy("updated_at", "status",
                                                                                   "customer"))
    return opened.select("subscription_id", "customer", "status", F.col("updated_at").alias("valid_from"),
                         nxt.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


# Job entry points ------------------------------------------------------------------------------------------

def _state_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return durable_dir(spark, "current_state", source_key(source_dir), name)


def charges_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    staged = StagedTables(spark, source_dir).charges_view
    return upsert_batches([staged], _state_path(spark, source_dir, "charges"))


def subscriptions_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    staged = StagedTables(spark, source_dir).subscriptions
    return upsert_batches([staged], _state_path(spark, source_dir, "subscriptions"))


def subscription_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    history = subscription_status_history(StagedTables(spark, source_dir).subscriptions)
    return write_table(history, "subscription_status_history")


def load_ledger_incrementally(spark: SparkSession, ledger_path: str, target: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Stage ledger files into ``target``, each ledger id once, resuming where a stopped run left off.

    A file stream over the ledger folder with an ``availableNow`` trigger processes each file exactly once; the
    stream checkpoint is the durable record of progress. Each micro-batch is staged, reduced to one row per id,
    anti-joined against the ids already loaded and written to its own ``batch=<id>`` partition with overwrite,
    so a batch replayed after a stop rewrites its own partition instead of appending twice.
    """
    raw = file_stream(spark, ledger_path, "credit_histories", files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, "credit_histories")
        one_per_id = staged.where(F.col("credit_history_id").isNotNull()).dropDuplicates(["credit_history_id"])
        try:
            loaded = spark.read.parquet(target).where(F.col("batch") != batch_id).select("credit_history_id")
            fresh = one_per_id.join(loaded, "credit_history_id", "left_anti")
        except AnalysisException:
            fresh = one_per_id
        (fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))

    query = (raw.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target).drop("batch")


def ledger_incremental_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    root = durable_dir(spark, "ledger_load", source_key(source_dir))
    return load_ledger_incrementally(spark, table_path(source_dir, "credit_histories"), f"{root}/table",
                                     f"{root}/checkpoint")
