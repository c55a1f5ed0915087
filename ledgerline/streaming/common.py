"""Shared pieces of the streaming jobs: file sources, durable locations and the result sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..config import durable_dir, source_key
from ..sources.raw import raw_schema, table_path


def streamable_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single local file as a glob matching only that file."""
    if os.path.isfile(path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one raw table, in file order.

    A micro-batch takes all files that are there, or ``files_per_batch`` of them if given. Files in sub-folders of ``path`` are picked up too.
    """
    reader = spark.readStream.schema(raw_schema(table)).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(streamable_path(path))


def job_locations(spark: SparkSession, source_dir: str, job: str) -> dict[str, str]:
    """Checkpoint, state and result folders of one streaming job over one source folder."""
    root = durable_dir(spark, "streams", job, source_key(source_dir))
    return {"checkpoint": f"{root}/checkpoint", "state": f"{root}/state", "result": f"{root}/result"}


def source_table(source_dir: str, table: str) -> str:
    return table_path(source_dir, table)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replace_result(path: str):
    """A ``foreachBatch`` function that replaces the result table with each complete-mode batch.

    The whole result is rewritten each time, so replaying a batch after a restart writes the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
