"""Hand-computed cases on small made-up rows, one behaviour each, plus plan-shape checks.

All rows here are invented for the tests. Unless stated, charges are paid and captured, dates are in 2024, the
reporting date is 2024-07-15 and the customer has one monthly subscription.
"""

import datetime as dt

import pytest

from ledgerline.functions.periods import plan_tier, tenure_band
from ledgerline.plans import credits, revenue
from ledgerline.sources.staging import staged_columns, staged_ddl

AS_OF = dt.date(2024, 7, 15)
UTC = dt.timezone.utc


def ts(y, m, d):
    return dt.datetime(y, m, d, 12, 0, tzinfo=UTC)


def staged(spark, name, rows):
    cols = [c.name for c in staged_columns(name)]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], staged_ddl(name))


def plans(spark, extra=()):
    base = [{"id": "p1", "stripe_id": "plan_m", "interval": "month", "interval_count": 1, "amount": 2000},
            {"id": "p2", "stripe_id": "plan_y", "interval": "year", "interval_count": 1, "amount": 19000},
            {"id": "p3", "stripe_id": "plan_w", "interval": "week", "interval_count": 1, "amount": 500}]
    return staged(spark, "plans", base + list(extra))


def sub(customer, plan="plan_m", sid=None, **kw):
    row = {"id": sid or f"sub_{customer}_{plan}", "customer": customer, "status": "active",
           "plan_data": f'{{"id": "{plan}"}}', "created": ts(2020, 1, 1), "start_date": ts(2020, 1, 1),
           "current_period_start": ts(2020, 1, 1), "current_period_end": ts(2020, 2, 1)}
    row.update(kw)
    return row


def charge(customer, when, cents, cid=None, **kw):
    row = {"id": cid or f"ch_{customer}_{when.isoformat()}_{cents}", "customer": customer, "paid": True,
           "captured": True, "amount": cents, "amount_captured": cents, "created": when}
    row.update(kw)
    return row


def monthly(spark, charges, subs, extra_plans=()):
    df = revenue.monthly_subscription_mrr(staged(spark, "charges_view", charges),
                                          staged(spark, "subscriptions", subs), plans(spark, extra_plans), AS_OF)
    return {r["month"]: r for r in df.collect()}


def test_coverage_includes_its_end(spark):
    rows = monthly(spark, [charge("c1", ts(2024, 3, 10), 2000)], [sub("c1")])
    assert len(rows) == 12
    assert rows[dt.date(2024, 3, 1)]["total_active_subscribers"] == "1"
    assert rows[dt.date(2024, 4, 1)]["total_active_subscribers"] == "1"
    assert rows[dt.date(2024, 5, 1)]["total_active_subscribers"] == "0"
    assert rows[dt.date(2024, 3, 1)]["monthly_revenue"] == "$20"
    assert rows[dt.date(2024, 4, 1)]["monthly_revenue"] == "$0"


def test_revenue_multiplies_by_subscriptions(spark):
    rows = monthly(spark, [charge("c1", ts(2024, 3, 10), 2000)],
                   [sub("c1", sid="s1"), sub("c1", sid="s2")])
    march = rows[dt.date(2024, 3, 1)]
    assert (march["monthly_active_subscribers"], march["monthly_revenue"], march["monthly_arpu"]) == \
        ("1", "$40", "$40")


def test_weekly_plan_counts_as_subscriber_not_revenue(spark):
    march = monthly(spark, [charge("c1", ts(2024, 3, 10), 500)], [sub("c1", "plan_w")])[dt.date(2024, 3, 1)]
    assert march["total_active_subscribers"] == "1" and march["total_revenue"] == "$0"


def test_money_rounds_half_away_from_zero(spark):
    march = monthly(spark, [charge("c1", ts(2024, 3, 10), 123450)], [sub("c1")])[dt.date(2024, 3, 1)]
    assert march["monthly_revenue"] == "$1,235"


def test_unmatched_plan_key_drops_the_charge(spark):
    march = monthly(spark, [charge("c1", ts(2024, 3, 10), 2000)], [sub("c1", "plan_missing")])
    assert march[dt.date(2024, 3, 1)]["total_revenue"] == "$0"


def test_empty_inputs_give_zero_rows_of_twelve(spark):
    rows = monthly(spark, [], [])
    assert len(rows) == 12 and all(r["total_revenue"] == "$0" for r in rows.values())


def test_plan_tiers(spark):
    df = spark.createDataFrame([("month", 4999), ("month", 5000), ("month", None), ("year", 100), ("week", 9999)],
                               "interval string, amount bigint")
    assert [r[0] for r in df.select(plan_tier()).collect()] == ["Basic", "Pro", "Other", "Enterprise", "Other"]


def test_tenure_band_edges(spark):
    df = spark.createDataFrame([(None,), (5,), (6,), (11,), (12,), (23,), (24,)], "m int")
    assert [r[0] for r in df.select(tenure_band("m")).collect()] == [
        "No Paid Charges", "0-5 Months Tenure", "6-11 Months Tenure", "6-11 Months Tenure",
        "12-23 Months Tenure", "12-23 Months Tenure", "24+ Months Tenure"]


def ledger(spark, rows):
    events = staged(spark, "credit_events", [{"credit_event_id": "1", "event_type": "usage"},
                                            {"credit_event_id": "6", "event_type": "bonus"}])
    hist = staged(spark, "credit_histories", [
        {"credit_history_id": str(i), "user_id": "u1", "credit_event_id": ev, "amount": amt,
         "credit_history_event_type": kind, "creditable_type": "faceless", "created_at_ts": when}
        for i, (ev, amt, kind, when) in enumerate(rows)])
    return hist, events


def test_balance_case(spark):
    hist, events = ledger(spark, [("6", 100.0, "credit", ts(2024, 1, 5)), ("1", -30.0, "debit", ts(2024, 1, 6)),
                                  ("1", -65.0, "debit", ts(2024, 3, 2))])
    bal = {r["month"].month: r for r in credits.monthly_credit_balance(hist, events).collect()}
    assert sorted(bal) == [1, 3]
    assert (bal[1]["cumulative_balance"], bal[1]["pct_remaining"]) == (70.0, 70.0)
    assert (bal[3]["cumulative_balance"], bal[3]["pct_remaining"]) == (5.0, 0.0)
    subs = staged(spark, "subscriptions", [])
    risk = {r["month"].month: r for r in credits.credit_churn_risk(
        credits.monthly_credit_balance(hist, events), subs, plans(spark)).collect()}
    assert risk[3]["low_balance_flag"] and not risk[1]["low_balance_flag"]


def test_positive_usage_lowers_spend(spark):
    hist, events = ledger(spark, [("1", 30.0, "debit", ts(2024, 1, 6))])
    assert credits.monthly_credit_usage(hist, events).first()["credits_spent"] == -30.0


def test_two_cancellations_repeat_a_churn_risk_row(spark):
    hist, events = ledger(spark, [("6", 100.0, "credit", ts(2024, 3, 5))])
    subs = staged(spark, "subscriptions", [
        sub("u1", sid=f"s{i}", status="canceled", canceled_at=ts(2024, 4, 3 + i)) for i in range(2)])
    rows = credits.credit_churn_risk(credits.monthly_credit_balance(hist, events), subs, plans(spark)).collect()
    assert len(rows) == 2 and all(r["next_month_churn_flag"] for r in rows)


def test_same_result_at_any_partition_count(spark, sf0001):
    from ledgerline.plans.revenue import subscription_mrr_unified_job
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, subscription_mrr_unified_job(spark, sf0001, AS_OF).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, subscription_mrr_unified_job(spark, sf0001, AS_OF).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_scans_prune_columns_and_push_filters(spark, sf001):
    from ledgerline.sources.staging import StagedTables
    s = StagedTables(spark, sf001)
    df = revenue.monthly_subscription_mrr(s.charges_view, s.subscriptions, s.plans, AS_OF)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<amount_captured:bigint,customer:string,paid:boolean,created:timestamp>" in text or \
        "struct<customer:string,amount_captured:bigint,paid:boolean,created:timestamp>" in text
    assert "EqualTo(paid,true)" in text


def test_options_end_exclusive_and_primary_only(spark):
    charges = staged(spark, "charges_view", [charge("c1", ts(2024, 3, 10), 2000)])
    subs = staged(spark, "subscriptions", [sub("c1", sid="s1"), sub("c1", sid="s2")])
    rows = {r["month"]: r for r in revenue.monthly_subscription_mrr(
        charges, subs, plans(spark), AS_OF, inclusive_end=False, primary_only=True).collect()}
    assert rows[dt.date(2024, 3, 1)]["total_active_subscribers"] == "1"
    assert rows[dt.date(2024, 4, 1)]["total_active_subscribers"] == "0"
    assert rows[dt.date(2024, 3, 1)]["monthly_revenue"] == "$20"


def test_lookback_filters_on_charge_date(spark):
    charges = staged(spark, "charges_view", [charge("c1", ts(2023, 5, 10), 19000)])
    subs = staged(spark, "subscriptions", [sub("c1", "plan_y")])
    m1 = {r["month"]: r for r in revenue.monthly_subscription_mrr(charges, subs, plans(spark), AS_OF).collect()}
    m3 = {r["period_start"]: r for r in revenue.subscription_mrr_unified(charges, subs, plans(spark), AS_OF)
          .where("period_type = 'monthly'").collect()}
    assert m1[dt.date(2023, 8, 1)]["total_active_subscribers"] == "0"
    assert m3[dt.date(2023, 8, 1)]["total_active_subscribers"] == "1"


def test_arr_is_twelve_times_a_year_of_monthly_revenue(spark):
    charges = staged(spark, "charges_view", [charge("c1", ts(2023, m, 10), 1000) for m in range(1, 13)])
    subs = staged(spark, "subscriptions", [sub("c1")])
    row = [r for r in revenue.subscription_mrr_unified(charges, subs, plans(spark), AS_OF).collect()
           if r["period_type"] == "annual" and r["period_year"] == 2023][0]
    assert (row["monthly_revenue"], row["annual_recurring_revenue"]) == ("$120", "$1,440")


def test_dashboard_month_with_only_an_untyped_video(spark):
    hist, events = ledger(spark, [("6", 100.0, "credit", ts(2024, 1, 5))])
    videos = staged(spark, "videos", [{"id": "v1", "user_id": "u1", "type": None, "created_at": ts(2024, 2, 3)}])
    bal = credits.monthly_credit_balance(hist, events)
    rows = {r["month"].month: r for r in credits.user_credit_trend_dashboard(
        bal, videos, staged(spark, "subscriptions", []), plans(spark)).collect()}
    feb = rows[2]
    assert (feb["cumulative_balance"], feb["total_video_count"], feb["faceless_count"], feb["real_clone_count"],
            feb["other_video_count"]) == (0.0, 1, 0, 0, 0)
    assert rows[1]["cumulative_balance"] == 100.0


def test_allocation_tier_never_matches_usage_tier(spark):
    hist, events = ledger(spark, [("6", 100.0, "credit", ts(2024, 1, 5)), ("1", -30.0, "debit", ts(2024, 1, 6))])
    subs = staged(spark, "subscriptions", [sub("u1", current_period_start=ts(2024, 1, 2))])
    out = credits.credit_allocation_vs_usage_by_plan(credits.monthly_credit_allocation(hist, events),
                                                     credits.monthly_credit_usage(hist, events), subs,
                                                     plans(spark)).collect()
    assert [(r["plan_tier"], r["sum_credits_granted"], r["sum_credits_spent"], r["pct_credits_spent"])
            for r in out] == [("Unknown", 100.0, 0.0, 0.0)]
    tiered = credits.credit_allocation_vs_usage_by_plan(credits.monthly_credit_allocation(hist, events),
                                                        credits.monthly_credit_usage(hist, events), subs,
                                                        plans(spark), resolve_tier=True).collect()
    assert [(r["plan_tier"], r["sum_credits_spent"], r["pct_credits_spent"]) for r in tiered] == [("Basic", 30.0, 30.0)]


def test_period_spines(spark):
    from ledgerline.functions.periods import MONTH, YEAR, period_spine
    months = [r[0] for r in period_spine(spark, AS_OF, MONTH, 12).collect()]
    years = [r[0] for r in period_spine(spark, AS_OF, YEAR, 5).collect()]
    assert months[0] == dt.date(2023, 7, 1) and months[-1] == dt.date(2024, 6, 1) and len(months) == 12
    assert years == [dt.date(y, 1, 1) for y in range(2019, 2024)]
