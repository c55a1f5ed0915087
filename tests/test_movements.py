"""Recurring-revenue movements and the reconciliation of the revenue report with cash.

Each report is compared with its reference SQL and with cases worked out by hand on rows made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import movements, revenue
from ledgerline.sources.staging import StagedTables

from .conftest import assert_matches_sql
from .reference import AS_OF, reference_sql
from .test_cases import charge, plans, staged, sub, ts

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", [("mrr_movements", movements.mrr_movements_job),
                                      ("revenue_report_reconciliation", movements.revenue_report_reconciliation_job)])
def test_matches_reference(spark, request, folder, name, job):
    source = request.getfixturevalue(folder)
    df = job(spark, source, AS_OF)
    assert df.count() == 24
    assert_matches_sql(df, source, reference_sql(name, AS_OF), ordered=True)


def moved(spark, subs):
    """Months with a movement: ``(month, new, reactivated, expansion, contraction, churned, closing)``."""
    df = movements.mrr_movements(staged(spark, "subscriptions", subs), plans(spark), AS_OF)
    rows = df.collect()
    for before, row in zip(rows, rows[1:]):
        assert row.opening_mrr == before.closing_mrr
    return [(r.month.month, *tuple(r)[2:]) for r in rows if r.month.year == 2024 and any(tuple(r)[2:7])]


def test_a_customer_starts_grows_shrinks_leaves_and_returns(spark):
    at = lambda m, d=15: {"start_date": ts(2024, m, d)}
    subs = [sub("c", sid="a", **at(1), canceled_at=ts(2024, 5, 2)),
            sub("c", sid="b", quantity=2, **at(2), canceled_at=ts(2024, 3, 20)),
            sub("c", "plan_y", sid="y", **at(6))]
    assert moved(spark, subs) == [(1, 2000, 0, 0, 0, 0, 2000), (2, 0, 0, 4000, 0, 0, 6000), (3, 0, 0, 0, 4000, 0, 2000),
                                  (5, 0, 0, 0, 0, 2000, 0), (6, 0, 1583, 0, 0, 0, 1583)]


def test_instants_on_a_month_s_edge(spark):
    first = lambda m: dt.datetime(2024, m, 1, tzinfo=UTC)
    # Live at the end of February: the trial is over by then. Canceled with March: live until its first instant.
    subs = [sub("a", start_date=first(2), trial_end=first(3)), sub("b", start_date=ts(2024, 1, 5), canceled_at=first(3)),
            sub("c", start_date=ts(2024, 1, 5), canceled_at=ts(2024, 1, 9)), sub("d", status="incomplete"),
            sub("e", "plan_w"), sub("f", "no such plan")]
    assert moved(spark, subs) == [(1, 2000, 0, 0, 0, 0, 2000), (2, 2000, 0, 0, 0, 0, 4000), (3, 0, 0, 0, 0, 2000, 2000)]


def test_a_newer_snapshot_of_a_subscription_replaces_the_older_one(spark):
    old = sub("c", sid="s", start_date=ts(2024, 1, 5), updated_at=ts(2024, 1, 5))
    new = dict(old, canceled_at=ts(2024, 3, 9), updated_at=ts(2024, 3, 9))
    assert moved(spark, [new, old, old]) == [(1, 2000, 0, 0, 0, 0, 2000), (3, 0, 0, 0, 0, 2000, 0)]


def test_each_departure_from_cash_is_named(spark):
    may = lambda d: ts(2024, 5, d)
    charges = [charge("one", may(1), 100), charge("one", may(2), 10, "x"), charge("one", may(2), 10, "x"),
               charge("two", may(3), 1000), charge("weekly", may(4), 7), charge("none", may(5), 3), charge(None, may(6), 2),
               charge("one", may(7), 5, paid=False), charge("two", may(8), None)]
    subs = [sub("one"), sub("two", sid="a"), sub("two", "plan_y"), sub("two", "plan_w"), sub("weekly", "plan_w")]
    rows = movements.revenue_report_reconciliation(staged(spark, "charges_view", charges), staged(spark, "subscriptions", subs),
                                                   plans(spark), AS_OF).where(F.col("month") == dt.date(2024, 5, 1))
    assert [tuple(r)[1:] for r in rows.collect()] == [(1122, 10, 5, 7, 1000, 2120)]


def test_reconciled_total_is_the_revenue_report_s(spark, sf001):
    s = StagedTables(spark, sf001)
    report = revenue.subscription_mrr_unified(s.charges_view, s.subscriptions, s.plans, AS_OF, formatted=False)
    shown = {r.period_start: r.total_revenue for r in report.where("period_type = 'monthly'").collect()}
    found = movements.revenue_report_reconciliation(s.charges_view, s.subscriptions, s.plans, AS_OF).collect()
    assert {r.month: (r.reported_cents + 50) // 100 for r in found} == shown
    for r in found:
        assert r.reported_cents == (r.collected_cents + r.repeated_cents - r.unmatched_cents - r.other_cycle_cents
                                    + r.multiplied_cents)
