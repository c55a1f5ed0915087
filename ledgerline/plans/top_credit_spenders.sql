-- The hundred users who spent the most credits over the whole ledger (ties by user id as text).
WITH u AS (
  SELECT CAST(h.user_id AS VARCHAR) AS user_id, sum(-h.amount) AS credits_spent, count(*) AS usage_count
  FROM credit_histories h JOIN credit_events e ON e.id = h.credit_events_id
  WHERE e.type = 'usage' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY credits_spent DESC, user_id) AS BIGINT) AS rank, user_id, credits_spent,
       CAST(usage_count AS BIGINT) AS usage_count
FROM u ORDER BY credits_spent DESC, user_id LIMIT 100
