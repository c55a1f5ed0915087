"""Staging, declared checks, accepted values and duplicate keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import stage
from .reference import reference_sql
from ledgerline.sources.staging import MART_INPUTS, staged_ddl

from .conftest import assert_matches_sql

AS_OF = dt.date(2024, 7, 15)

STAGE_JOBS = [
    ("stage_charges", stage.stage_charges_job), ("stage_subscriptions", stage.stage_subscriptions_job),
    ("stage_plans", stage.stage_plans_job), ("stage_billing_customers", stage.stage_billing_customers_job),
    ("stage_invoices", stage.stage_invoices_job), ("stage_credit_events", stage.stage_credit_events_job),
    ("stage_credit_histories", stage.stage_credit_histories_job), ("stage_videos", stage.stage_videos_job),
    ("stage_facelesses", stage.stage_facelesses_job), ("stage_real_clones", stage.stage_real_clones_job),
    ("stage_captions", stage.stage_captions_job), ("stage_coupons", stage.stage_coupons_job),
    ("stage_refunds", stage.stage_refunds_job), ("stage_users", stage.stage_users_job),
    ("stage_social_accounts", stage.stage_social_accounts_job), ("stage_ideas", stage.stage_ideas_job),
]


@pytest.mark.parametrize("name,job", STAGE_JOBS)
def test_staging_matches_reference(spark, odd, name, job):
    assert_matches_sql(job(spark, odd), odd, reference_sql(name))


def test_staging_keeps_rows_and_schema(spark, sf001):
    for name in MART_INPUTS:
        staged = stage.stage_table(spark, sf001, name)
        raw = spark.read.parquet(f"{sf001}/{name}.parquet")
        assert staged.count() == raw.count()
        assert staged.schema.simpleString() == spark.createDataFrame([], staged_ddl(name)).schema.simpleString()
        assert spark.table(name).count() == raw.count()


def test_bad_value_fails_the_cast(spark):
    raw = spark.createDataFrame([("1", "x")], "id string, amount string")
    from ledgerline.sources.staging import parse_spec
    cols = [F.col(c.raw).cast(c.type).alias(c.name) for c in parse_spec("id string, amount bigint")]
    with pytest.raises(Exception):
        raw.select(*cols).collect()


def test_staging_specs_cover_every_table_and_column():
    from ledgerline.sources.staging import STAGING_SPECS, staged_columns
    assert len(STAGING_SPECS) == 38
    assert sum(len(staged_columns(name)) for name in STAGING_SPECS) == 498
    for name in STAGING_SPECS:
        names = [c.name for c in staged_columns(name)]
        assert len(names) == len(set(names)), name
        assert {c.type for c in staged_columns(name)} <= {"string", "bigint", "double", "boolean", "timestamp"}


def test_reserved_word_columns_are_read_by_name(spark):
    from ledgerline.sources.staging import stage
    # Made-up raw rows for the two tables whose raw columns are SQL keywords.
    trackers = spark.createDataFrame([("1", "7", "videos", "5", "30")], "id string, user_id string, name string, "
                                     "count string, limit string")
    for c in ("trackable_type", "trackable_id", "created_at", "updated_at"):
        trackers = trackers.withColumn(c, F.lit(None).cast("string"))
    row = stage(trackers, "trackers").first()
    assert (row["current_count"], row["tracker_limit"]) == (5, 30)
    meta = spark.createDataFrame([("1", "video", "x", "color", "[1]")], "id string, type string, provider string, "
                                 "key string, values string")
    for c in ("created_at", "updated_at"):
        meta = meta.withColumn(c, F.lit(None).cast("string"))
    assert stage(meta, "metadata").first()["metadata_key"] == "color"
