"""Streaming per-user monthly video counts by type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..session import configure
from .common import file_stream, job_locations, replace_result, run_to_completion, source_table


def video_counts(videos: DataFrame) -> DataFrame:
    """Per user and UTC month: total, faceless, real_clone, other typed and untyped videos."""
    t = F.col("type")
    return (videos.groupBy(F.col("user_id").cast("string").alias("user_id"), month_start("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(t == "faceless").alias("faceless"),
                 F.count_if(t == "real_clone").alias("real_clone"),
                 F.count_if(~t.isin("faceless", "real_clone")).alias("other"),
                 F.count_if(t.isNull()).alias("untyped")))


def stream_video_counts(spark: SparkSession, videos_path: str, checkpoint: str, result: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep per-user monthly video counts current as video files arrive; each video id counts once."""
    videos = file_stream(spark, videos_path, "videos", files_per_batch).dropDuplicates(["id"])
    query = (video_counts(videos).writeStream.outputMode("complete").foreachBatch(replace_result(result))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(result)


def stream_video_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    where = job_locations(spark, source_dir, "video_counts")
    return stream_video_counts(spark, source_table(source_dir, "videos"), where["checkpoint"], where["result"])
