"""Credit reports against their reference SQL, plus ledger invariants."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import credits
from .reference import reference_sql

from .conftest import assert_matches_sql

JOBS = [
    ("monthly_credit_allocation", credits.monthly_credit_allocation_job),
    ("monthly_credit_usage", credits.monthly_credit_usage_job),
    ("credit_usage_by_tenure", credits.credit_usage_by_tenure_job),
    ("service_credit_efficiency", credits.service_credit_efficiency_job),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference(spark, request, folder, name, job):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, reference_sql(name))


def test_last_balance_is_grants_minus_spend(spark, sf001):
    bal = credits.monthly_credit_balance_job(spark, sf001)
    totals = bal.groupBy("user_id").agg(F.sum("net_change").alias("net"), F.max("month").alias("last"))
    last = bal.join(totals.withColumnRenamed("last", "month"), ["user_id", "month"])
    bad = last.where(F.abs(F.col("cumulative_balance") - F.col("net")) > 1e-6)
    assert bad.count() == 0
