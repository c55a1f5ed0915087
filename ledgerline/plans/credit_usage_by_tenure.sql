-- Mean monthly credit spend per user by months since the user's first paid charge.
WITH usage AS (
  SELECT CAST(h.user_id AS VARCHAR) AS user_id,
         CAST(date_trunc('month', timezone('UTC', h.created_at)) AS DATE) AS month,
         sum(-h.amount) AS spent
  FROM credit_histories h JOIN credit_events e ON e.id = h.credit_events_id
  WHERE e.type = 'usage'
  GROUP BY 1, 2
),
first_paid AS (
  SELECT customer, min(CAST(date_trunc('month', timezone('UTC', created)) AS DATE)) AS first_month
  FROM charges_view WHERE paid AND customer IS NOT NULL GROUP BY customer
),
t AS (
  SELECT u.user_id, u.month, u.spent,
         (year(u.month) - year(f.first_month)) * 12 + month(u.month) - month(f.first_month) AS tenure
  FROM usage u JOIN first_paid f ON f.customer = u.user_id
  WHERE u.month >= f.first_month
)
SELECT month, CAST(tenure AS BIGINT) AS tenure_in_months,
       sign(avg(spent)) * floor(abs(avg(spent)) * 10 + 0.5) / 10 AS avg_credits_spent,
       CAST(count(DISTINCT user_id) AS BIGINT) AS num_users_in_bucket
FROM t GROUP BY month, tenure
