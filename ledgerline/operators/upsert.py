"""Current-state tables: merge batches of record versions, keeping the newest version of each key.

The table is a Parquet folder partitioned by a hash bucket of the key. A batch touches only the buckets its keys
hash to: those partitions are read, merged with the batch, checkpointed (so the write does not read what it
replaces) and overwritten with dynamic partition overwrite. The merge is idempotent and order-free (newest
version per key, remaining ties broken by the whole row), so re-running a batch after a stop, loading the input
in any split or in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from .ranking import newest_version

BUCKET = "_key_bucket"
DEFAULT_BUCKETS = 64


def key_bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current-state table at ``path`` without its bucket column, or None when nothing was merged yet."""
    try:
        return spark.read.parquet(path).drop(BUCKET)
    except AnalysisException:
        return None


def merge_newest(batch: DataFrame, path: str, key: str = "id", order: tuple[str, ...] = ("updated_at", "received_at"),
                 buckets: int = DEFAULT_BUCKETS, bucket_by: str | None = None) -> list[int]:
    """Merge one batch of versions into the current-state table at ``path`` (rows with NULL key are left out).

    Partitions are hash buckets of ``bucket_by`` (the key by default; it must not change between versions of a
    key). Returns the buckets the batch touched.
    """
    spark = batch.sparkSession
    columns = batch.columns
    incoming = newest_version(batch, key, order).withColumn(BUCKET, key_bucket(bucket_by or key, buckets))
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    # At most ``buckets`` distinct values reach the driver.
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if existing is None:
        merged = incoming
    else:
        current = existing.where(F.col(BUCKET).isin(touched)).select(*columns, BUCKET)
        merged = newest_version(current.unionByName(incoming), key, order)
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint()
    # As many writer tasks as the session's shuffles have, shared among the touched buckets.
    writers = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // max(1, len(touched)))
    spread = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(writers))
    (merged.repartition(F.col(BUCKET), spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return touched
