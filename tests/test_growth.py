"""Growth reports against their reference SQL, and cases worked out by hand on rows made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.scores import score, score_cuts
from ledgerline.plans import growth

from .conftest import assert_matches_sql
from .reference import AS_OF, reference_sql
from .test_cases import charge, staged, ts

DATED = [("customer_rfm", growth.customer_rfm_job), ("signup_activation", growth.signup_activation_job)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", DATED)
def test_dated_matches_reference(spark, request, folder, name, job):
    source = request.getfixturevalue(folder)
    df = job(spark, source, AS_OF)
    assert df.count() > 0
    assert_matches_sql(df, source, reference_sql(name, AS_OF))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_coupon_usage_matches_reference(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(growth.coupon_usage_job(spark, source), source, reference_sql("coupon_usage"))


@pytest.mark.parametrize("values", [[5], [1, 1, 1], [-3, 0, 7, 7, 7, 7, 7, 8, 10 ** 12], list(range(-20, 1000, 7)),
                                    random.Random(4).choices(range(50), k=300)])
def test_scores_follow_from_the_rows_below(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(3)
    cuts = score_cuts(df, ["x"])["x"]
    found = {r.x: r.s for r in df.select("x", score("x", cuts).alias("s")).collect()}
    assert found == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}


def test_no_customers_have_no_scores(spark):
    assert growth.customer_rfm(staged(spark, "charges_view", []), AS_OF).count() == 0


def test_activation_counts_from_the_signup_instant_for_thirty_days(spark):
    utc = dt.timezone.utc
    since = dt.datetime(2024, 3, 10, 12, tzinfo=utc)
    second, month = dt.timedelta(seconds=1), dt.timedelta(days=30)
    users = [{"user_id": u, "created_at_ts": since} for u in ("early", "start", "last", "late", "idle", "idle")]
    users.append({"user_id": "recent", "created_at_ts": ts(2024, 6, 20)})
    at = {"early": since - second, "start": since, "last": since + month - second, "late": since + month}
    charges = [charge(u, when, 100) for u, when in at.items()] + [charge("idle", since, 100, paid=False)]
    videos = [{"id": str(i), "user_id": "idle", "created_at": since + dt.timedelta(days=i)} for i in (-1, 3, 3)]
    empty = lambda name: staged(spark, name, [])
    rows = growth.signup_activation(staged(spark, "users", users), empty("social_accounts"), staged(spark, "videos", videos),
                                    empty("credit_histories"), empty("credit_events"), staged(spark, "charges_view", charges), AS_OF)
    assert [tuple(r) for r in rows.collect()] == [(dt.date(2024, 3, 1), 5, 0, 1, 0, 2)]


def test_coupon_codes_match_without_case_and_blanks(spark):
    coupons = [{"id": "1", "stripe_id": "SPRING"}, {"id": "2", "stripe_id": "unused"}]
    users = [{"user_id": u, "promo_code": code} for u, code in (("a", " spring "), ("a", " spring "), ("b", "Spring"), ("c", None), ("d", "x"))]
    charges = [charge("a", ts(2024, 5, 1), 900, amount_refunded=100), charge("c", ts(2024, 5, 1), 5), charge("b", ts(2024, 5, 1), 5, paid=False)]
    rows = growth.coupon_usage(staged(spark, "coupons", coupons), staged(spark, "users", users), staged(spark, "charges_view", charges))
    assert {tuple(r) for r in rows.collect()} == {("1", "SPRING", 2, 1, 800, 50.0), ("2", "unused", 0, 0, 0, 0.0)}
