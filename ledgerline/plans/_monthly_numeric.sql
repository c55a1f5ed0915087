-- Numeric form of the monthly recurring-revenue report (counts, whole dollars), for the analyses.
WITH p AS (
  SELECT year(DATE '${as_of}') * 12 + month(DATE '${as_of}') - 1 AS m0
),
joined AS (
  SELECT c.customer,
         year(timezone('UTC', c.created)) * 12 + month(timezone('UTC', c.created)) - 1 AS idx,
         c.amount_captured,
         pl.interval,
         CASE WHEN pl.interval = 'year' THEN pl.interval_count * 12
              WHEN pl.interval = 'month' THEN pl.interval_count ELSE 1 END AS k
  FROM charges_view c
  JOIN subscriptions s ON c.customer = s.customer
  JOIN plans pl
    ON pl.stripe_id = CASE WHEN json_valid(s.plan_data) THEN json_extract_string(s.plan_data, '$.id') END
  CROSS JOIN p
  WHERE c.paid AND year(timezone('UTC', c.created)) * 12 + month(timezone('UTC', c.created)) - 1 >= p.m0 - 12
),
covered AS (
  SELECT customer, interval, unnest(generate_series(idx, idx + k)) AS idx
  FROM joined WHERE k IS NOT NULL
),
subs AS (
  SELECT idx,
         count(DISTINCT CASE WHEN interval = 'month' THEN customer END) AS ms,
         count(DISTINCT CASE WHEN interval = 'year' THEN customer END) AS ys,
         count(DISTINCT customer) AS ts
  FROM covered GROUP BY idx
),
rev AS (
  SELECT idx,
         CAST(coalesce(sum(CASE WHEN interval = 'month' THEN amount_captured END), 0) AS BIGINT) AS mc,
         CAST(coalesce(sum(CASE WHEN interval = 'year' THEN amount_captured END), 0) AS BIGINT) AS yc
  FROM joined CROSS JOIN p WHERE idx < p.m0 GROUP BY idx
),
spine AS (
  SELECT p.m0 - i AS idx FROM p, range(1, 13) r(i)
),
m AS (
  SELECT make_date(CAST(s.idx // 12 AS INTEGER), CAST(s.idx % 12 + 1 AS INTEGER), 1) AS month,
         CAST(coalesce(b.ms, 0) AS BIGINT) AS ms, CAST(coalesce(b.ys, 0) AS BIGINT) AS ys,
         CAST(coalesce(b.ts, 0) AS BIGINT) AS ts,
         coalesce(r.mc, 0) AS mc, coalesce(r.yc, 0) AS yc
  FROM spine s LEFT JOIN subs b ON b.idx = s.idx LEFT JOIN rev r ON r.idx = s.idx
)
SELECT month,
       ms AS monthly_active_subscribers,
       ys AS annual_active_subscribers,
       ts AS total_active_subscribers,
       CAST(sign(mc) * ((2 * abs(mc) + 100) // 200) AS BIGINT) AS monthly_revenue,
       CAST(sign(yc) * ((2 * abs(yc) + 100) // 200) AS BIGINT) AS annual_revenue,
       CAST(sign(mc + yc) * ((2 * abs(mc + yc) + 100) // 200) AS BIGINT) AS total_revenue
FROM m
