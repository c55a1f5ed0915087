-- Churned customers over subscribers at the start of the month, for the twelve complete months before ${as_of}.
WITH p AS (SELECT CAST(date_trunc('month', DATE '${as_of}') AS DATE) AS m0),
spine AS (SELECT CAST(p.m0 - to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM p, range(1, 13) r(i)),
starts AS (
  SELECT CAST(period_start + INTERVAL 1 MONTH AS DATE) AS month, total_active_subscribers AS subs
  FROM ${include:_unified_numeric} u WHERE period_type = 'monthly'
),
churned AS (
  SELECT CAST(date_trunc('month', timezone('UTC', canceled_at)) AS DATE) AS month, count(DISTINCT customer) AS n
  FROM subscriptions CROSS JOIN p
  WHERE status = 'canceled' AND canceled_at IS NOT NULL
    AND timezone('UTC', canceled_at) >= CAST(p.m0 - INTERVAL 12 MONTH AS TIMESTAMP)
    AND timezone('UTC', canceled_at) < CAST(p.m0 AS TIMESTAMP)
  GROUP BY 1
)
SELECT s.month, CAST(coalesce(st.subs, 0) AS BIGINT) AS subscribers_at_start,
       CAST(coalesce(c.n, 0) AS BIGINT) AS churned_customers,
       CASE WHEN coalesce(st.subs, 0) = 0 THEN NULL
            ELSE ((2 * coalesce(c.n, 0) * 10000 + st.subs) // (2 * st.subs)) / 100.0 END AS churn_rate
FROM spine s LEFT JOIN starts st ON st.month = s.month LEFT JOIN churned c ON c.month = s.month
