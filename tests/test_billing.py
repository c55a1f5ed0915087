"""Billing reports against their reference SQL."""

import datetime as dt

import pytest

from ledgerline.plans import billing, revenue
from .reference import reference_sql

from .conftest import assert_matches_sql

AS_OF = dt.date(2024, 7, 15)

JOBS = [
    ("daily_paid_revenue", billing.daily_paid_revenue_job),
    ("payment_failure_summary", billing.payment_failure_summary_job),
    ("monthly_refund_summary", billing.monthly_refund_summary_job),
    ("failed_payment_recovery", billing.failed_payment_recovery_job),
    ("trial_conversion", billing.trial_conversion_job),
    ("subscription_status_counts", billing.subscription_status_counts_job),
    ("plan_tier_monthly_revenue", billing.plan_tier_monthly_revenue_job),
    ("charge_coverage_months", revenue.charge_coverage_months_job),
]
DATED = [
    ("cohort_retention", billing.cohort_retention_job),
    ("monthly_churn_rate", billing.monthly_churn_rate_job),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference(spark, request, folder, name, job):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, reference_sql(name))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", DATED)
def test_dated_matches_reference(spark, request, folder, name, job):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source, AS_OF), source, reference_sql(name, AS_OF))
