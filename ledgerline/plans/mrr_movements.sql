-- Recurring revenue of every customer at every month's end, compared month by month.
WITH subs AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST) AS rn
  FROM subscriptions
), prices AS (
  SELECT *, row_number() OVER (PARTITION BY stripe_id ORDER BY updated_at DESC NULLS LAST) AS rn FROM plans
), worth AS (
  SELECT s.*, CASE WHEN p.interval = 'month' THEN round(p.amount * coalesce(s.quantity, 1) / p.interval_count)
                   WHEN p.interval = 'year' THEN round(p.amount * coalesce(s.quantity, 1) / (12 * p.interval_count))
              END AS cents
  FROM subs s JOIN prices p ON p.stripe_id = CASE WHEN json_valid(s.plan_data) THEN s.plan_data ->> '$.id' END AND p.rn = 1
  WHERE s.rn = 1 AND s.status <> 'incomplete'
), ends AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2010-02-01 00:00:00+00', TIMESTAMPTZ '${as_of} 00:00:00+00', INTERVAL 1 MONTH)) AS e
), held AS (
  SELECT c.customer, ends.e, coalesce(sum(w.cents), 0) AS mrr
  FROM (SELECT DISTINCT customer FROM subscriptions) c CROSS JOIN ends
  LEFT JOIN worth w ON w.customer = c.customer AND w.start_date < e AND (w.trial_end IS NULL OR w.trial_end <= e)
    AND (w.canceled_at IS NULL OR w.canceled_at >= e)
  GROUP BY ALL
), steps AS (
  SELECT e, mrr, lag(mrr, 1, 0) OVER w AS was, coalesce(max(mrr) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM held WINDOW w AS (PARTITION BY customer ORDER BY e)
)
SELECT CAST(e - INTERVAL 1 MONTH AS DATE) AS month, CAST(sum(was) AS BIGINT) AS opening_mrr,
       CAST(coalesce(sum(mrr) FILTER (was = 0 AND most = 0), 0) AS BIGINT) AS new_mrr,
       CAST(coalesce(sum(mrr) FILTER (was = 0 AND most > 0), 0) AS BIGINT) AS reactivated_mrr,
       CAST(coalesce(sum(mrr - was) FILTER (was > 0 AND mrr > was), 0) AS BIGINT) AS expansion_mrr,
       CAST(coalesce(sum(was - mrr) FILTER (mrr > 0 AND mrr < was), 0) AS BIGINT) AS contraction_mrr,
       CAST(coalesce(sum(was) FILTER (mrr = 0), 0) AS BIGINT) AS churned_mrr, CAST(sum(mrr) AS BIGINT) AS closing_mrr
FROM steps WHERE e > date_trunc('month', TIMESTAMPTZ '${as_of} 00:00:00+00') - INTERVAL 24 MONTH
GROUP BY e ORDER BY e
