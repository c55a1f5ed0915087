-- Each paid charge row with the number of its customer's subscription-plan pairs, summed by month.
WITH pairs AS (
  SELECT s.customer, count(*) AS matches, count(*) FILTER (p.interval IN ('month', 'year')) AS n
  FROM subscriptions s JOIN plans p ON p.stripe_id = CASE WHEN json_valid(s.plan_data) THEN s.plan_data ->> '$.id' END
  GROUP BY 1
), paid AS (
  SELECT date_trunc('month', c.created) AS month, coalesce(c.amount_captured, 0) AS cents, p.matches, p.n,
         row_number() OVER (PARTITION BY c.id ORDER BY c.updated_at DESC NULLS LAST, c.received_at DESC NULLS LAST) AS version
  FROM charges_view c LEFT JOIN pairs p ON p.customer = c.customer WHERE c.paid
), months AS (
  SELECT unnest(generate_series(date_trunc('month', TIMESTAMPTZ '${as_of} 00:00:00+00') - INTERVAL 24 MONTH,
                                date_trunc('month', TIMESTAMPTZ '${as_of} 00:00:00+00') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month
)
SELECT CAST(m.month AS DATE) AS month, CAST(coalesce(sum(cents) FILTER (version = 1), 0) AS BIGINT) AS collected_cents,
       CAST(coalesce(sum(cents) FILTER (version > 1), 0) AS BIGINT) AS repeated_cents,
       CAST(coalesce(sum(cents) FILTER (matches IS NULL), 0) AS BIGINT) AS unmatched_cents,
       CAST(coalesce(sum(cents) FILTER (n = 0), 0) AS BIGINT) AS other_cycle_cents,
       CAST(coalesce(sum(cents * (n - 1)) FILTER (n > 1), 0) AS BIGINT) AS multiplied_cents,
       CAST(coalesce(sum(cents * n), 0) AS BIGINT) AS reported_cents
FROM months m LEFT JOIN paid USING (month) GROUP BY 1 ORDER BY 1
