"""Approximate figures within their stated error, and the top spenders against reference SQL."""

import math

from ledgerline.plans import approx
from .reference import reference_sql

from .conftest import assert_matches_sql, duck


def test_monthly_active_users_within_five_percent(spark, sf001):
    est = {r["month"]: r["active_users_estimate"] for r in approx.approx_monthly_active_users_job(spark, sf001).collect()}
    _, exact = duck(sf001, """
        SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE), count(DISTINCT user_id)
        FROM credit_histories GROUP BY 1""")
    assert len(est) == len(exact)
    for month, n in exact:
        assert abs(est[month] - n) <= 0.05 * n


def test_spend_percentiles_within_rank_bounds(spark, odd):
    got = {r["service_type"]: r for r in approx.approx_spend_percentiles_job(spark, odd).collect()}
    _, rows = duck(odd, """
        SELECT h.creditable_type, list(s ORDER BY s) FROM (
          SELECT h.user_id, date_trunc('month', timezone('UTC', h.created_at)) AS m, h.creditable_type,
                 sum(-h.amount) AS s
          FROM credit_histories h JOIN credit_events e ON e.id = h.credit_events_id
          WHERE e.type = 'usage' GROUP BY 1, 2, 3) h GROUP BY 1""")
    assert len(got) == len(rows)
    for service, values in rows:
        r = got[service]
        n = len(values)
        assert r["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert values[lo - 1] <= r[col] <= values[hi - 1]


def test_top_spenders_match_reference(spark, odd):
    df = approx.top_credit_spenders_job(spark, odd)
    assert df.count() == 100
    assert_matches_sql(df, odd, reference_sql("top_credit_spenders"))
