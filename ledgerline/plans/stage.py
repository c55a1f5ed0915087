"""Staging jobs: read a raw table with its declared schema, type it, publish it as the staged view of that name.

Each returns the staged DataFrame, one row per raw row. The view is lazy: casts run when a reader reads it, so a
value that cannot be cast fails that reader's job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure
from ..sources.raw import read_raw
from ..sources.sinks import publish_view
from ..sources.staging import (
    BILLING_CATALOG, CONTENT_TABLES, MART_INPUTS, USER_TABLES, VIDEO_ASSET_TABLES, stage,
)


def stage_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stage one raw table of ``source_dir`` and publish it as a view named after the table."""
    configure(spark)
    return publish_view(stage(read_raw(spark, source_dir, name), name), name)


def stage_group(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Stage and publish several tables; returns them by name."""
    return {name: stage_table(spark, source_dir, name) for name in names}


def stage_mart_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eleven staged tables the reporting marts read."""
    return stage_group(spark, source_dir, MART_INPUTS)


def stage_charges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "charges_view")


def stage_subscriptions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "subscriptions")


def stage_plans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "plans")


def stage_billing_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "customers_view")


def stage_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "invoices_view")


def stage_credit_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "credit_events")


def stage_credit_histories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "credit_histories")


def stage_videos_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "videos")


def stage_facelesses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "facelesses")


def stage_real_clones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "real_clones")


def stage_captions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "captions")


def stage_coupons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "coupons")


def stage_refunds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "refunds")


def stage_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "users")


def stage_social_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "social_accounts")


def stage_ideas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "ideas")


def stage_billing_catalog(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Coupons, payment intents, prices, products and refunds."""
    return stage_group(spark, source_dir, BILLING_CATALOG)


def stage_user_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Users, industries and their links, social accounts and channels, trackers and feedback."""
    return stage_group(spark, source_dir, USER_TABLES)


def stage_content_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Ideas, keywords and their user links, surveys, questions, answers, tags, taggables, bookmarks, templates,
    related topics and provider metadata."""
    return stage_group(spark, source_dir, CONTENT_TABLES)


def stage_video_assets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Avatars, footages and ordered video-asset links."""
    return stage_group(spark, source_dir, VIDEO_ASSET_TABLES)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per staged table with its name, column count and row count (a summary of a staging group)."""
    from pyspark.sql import functions as F
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("long").alias("columns"),
        F.col("rows").cast("long").alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
