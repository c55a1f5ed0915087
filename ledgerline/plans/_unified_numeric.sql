-- Numeric form of the unified recurring-revenue report (counts, whole dollars), for the analyses.
WITH p AS (
  SELECT year(DATE '${as_of}') * 12 + month(DATE '${as_of}') - 1 AS m0, year(DATE '${as_of}') AS y0
),
joined AS (
  SELECT c.customer,
         year(timezone('UTC', c.created)) * 12 + month(timezone('UTC', c.created)) - 1 AS idx,
         year(timezone('UTC', c.created)) AS yr,
         c.amount_captured,
         pl.interval,
         pl.interval_count
  FROM charges_view c
  JOIN subscriptions s ON c.customer = s.customer
  JOIN plans pl
    ON pl.stripe_id = CASE WHEN json_valid(s.plan_data) THEN json_extract_string(s.plan_data, '$.id') END
  WHERE c.paid
),
periods AS (
  SELECT 'monthly' AS period_type, p.m0 - i AS per FROM p, range(1, 25) r(i)
  UNION ALL
  SELECT 'annual', p.y0 - i FROM p, range(1, 6) r(i)
),
covered AS (
  SELECT 'monthly' AS period_type, customer, interval,
         unnest(generate_series(idx, idx + CASE WHEN interval = 'year' THEN interval_count * 12
                                              WHEN interval = 'month' THEN interval_count ELSE 1 END)) AS per
  FROM joined CROSS JOIN p
  WHERE idx >= p.m0 - 24
    AND (CASE WHEN interval = 'year' THEN interval_count * 12 WHEN interval = 'month' THEN interval_count ELSE 1 END) IS NOT NULL
  UNION ALL
  SELECT 'annual', customer, interval,
         unnest(generate_series(yr, yr + CASE WHEN interval = 'year' THEN interval_count ELSE 1 END))
  FROM joined CROSS JOIN p
  WHERE yr >= p.y0 - 5 AND (CASE WHEN interval = 'year' THEN interval_count ELSE 1 END) IS NOT NULL
),
subs AS (
  SELECT period_type, per,
         count(DISTINCT CASE WHEN interval = 'month' THEN customer END) AS ms,
         count(DISTINCT CASE WHEN interval = 'year' THEN customer END) AS ys,
         count(DISTINCT customer) AS ts
  FROM covered GROUP BY period_type, per
),
rev AS (
  SELECT 'monthly' AS period_type, idx AS per,
         CAST(coalesce(sum(CASE WHEN interval = 'month' THEN amount_captured END), 0) AS BIGINT) AS mc,
         CAST(coalesce(sum(CASE WHEN interval = 'year' THEN amount_captured END), 0) AS BIGINT) AS yc
  FROM joined CROSS JOIN p WHERE idx >= p.m0 - 24 AND idx < p.m0 GROUP BY idx
  UNION ALL
  SELECT 'annual', yr,
         CAST(coalesce(sum(CASE WHEN interval = 'month' THEN amount_captured END), 0) AS BIGINT),
         CAST(coalesce(sum(CASE WHEN interval = 'year' THEN amount_captured END), 0) AS BIGINT)
  FROM joined CROSS JOIN p WHERE yr >= p.y0 - 5 AND yr < p.y0 GROUP BY yr
),
m AS (
  SELECT ps.period_type,
         CASE WHEN ps.period_type = 'monthly'
              THEN make_date(CAST(ps.per // 12 AS INTEGER), CAST(ps.per % 12 + 1 AS INTEGER), 1)
              ELSE make_date(CAST(ps.per AS INTEGER), 1, 1) END AS period_start,
         CAST(coalesce(b.ms, 0) AS BIGINT) AS ms, CAST(coalesce(b.ys, 0) AS BIGINT) AS ys,
         CAST(coalesce(b.ts, 0) AS BIGINT) AS ts,
         coalesce(r.mc, 0) AS mc, coalesce(r.yc, 0) AS yc
  FROM periods ps
  LEFT JOIN subs b ON b.period_type = ps.period_type AND b.per = ps.per
  LEFT JOIN rev r ON r.period_type = ps.period_type AND r.per = ps.per
)
SELECT period_start, period_type,
       CAST(year(period_start) AS BIGINT) AS period_year,
       CASE WHEN period_type = 'monthly' THEN CAST(month(period_start) AS BIGINT) END AS period_month,
       ms AS monthly_active_subscribers,
       ys AS annual_active_subscribers,
       ts AS total_active_subscribers,
       CAST(sign(mc) * ((2 * abs(mc) + 100) // 200) AS BIGINT) AS monthly_revenue,
       CAST(sign(yc) * ((2 * abs(yc) + 100) // 200) AS BIGINT) AS annual_revenue,
       CAST(sign(mc + yc) * ((2 * abs(mc + yc) + 100) // 200) AS BIGINT) AS total_revenue,
       CAST(CASE WHEN ms > 0 THEN sign(mc) * ((2 * abs(mc) + 100 * ms) // (200 * ms)) ELSE 0 END AS BIGINT) AS monthly_arpu,
       CAST(CASE WHEN ys > 0 THEN sign(yc) * ((2 * abs(yc) + 100 * ys) // (200 * ys)) ELSE 0 END AS BIGINT) AS annual_arpu,
       CAST(CASE WHEN ts > 0 THEN sign(mc + yc) * ((2 * abs(mc + yc) + 100 * ts) // (200 * ts)) ELSE 0 END AS BIGINT) AS total_arpu,
       CASE WHEN period_type = 'monthly'
            THEN CAST(sign(mc + yc) * ((2 * abs(mc + yc) + 100) // 200) AS BIGINT) END AS monthly_mrr,
       CASE WHEN period_type = 'annual'
            THEN CAST(sign(12 * mc + yc) * ((2 * abs(12 * mc + yc) + 100) // 200) AS BIGINT) END AS annual_recurring_revenue
FROM m
