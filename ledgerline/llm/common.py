"""Shared steps: reading corpus tables, choosing vocabulary files and cutting lineage with written tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import write_working as written


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def crc32_of_id(doc_id) -> "F.Column":
    """CRC-32 of an id's decimal text, used to split documents into fixed folds."""
    return F.crc32(doc_id.cast("string").cast("binary"))
