"""Sinks: staged views and replaced reporting tables.

Reporting tables are rebuilt in full on every run and written with ``mode('overwrite')``, so a rerun after a
stop converges to the same table. Writing a report and reading it back also cuts the lineage of the reports
that read it, so a lost executor recomputes from the written files rather than from the raw tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..config import durable_dir

REPORTING_DATABASE = "reporting"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staged table as a session view of that name (lazy; nothing is computed)."""
    df.createOrReplaceTempView(name)
    return df


def reporting_table_name(name: str, database: str = REPORTING_DATABASE) -> str:
    return f"{database}.{name}"


def write_table(df: DataFrame, name: str, database: str = REPORTING_DATABASE,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace a reporting table with ``df`` and return the table as written.

    The table lives in its database's folder in the warehouse (shared storage on a cluster). Its location is given
    explicitly, so a session whose catalog does not know the table yet replaces it too.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    full_name = reporting_table_name(name, database)
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    writer.option("path", f"{location}/{name}").saveAsTable(full_name)
    return spark.table(full_name)


def write_working(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and return the table as written.

    For steps of one run: later steps read the files, so a lost executor costs a re-read instead of everything before
    this point, and a table used twice is computed once. The folder may go when the job is over.
    """
    path = durable_dir(df.sparkSession, "scratch", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, name: str, database: str = REPORTING_DATABASE) -> DataFrame:
    return spark.table(reporting_table_name(name, database))
