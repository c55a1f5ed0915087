-- Credits spent per unit produced, per service and month, for faceless videos, clone videos and captions.
WITH spend AS (
  SELECT h.creditable_type AS service_type, date_trunc('month', timezone('UTC', h.created_at)) AS month,
         sum(-h.amount) AS total_credits_spent
  FROM credit_histories h JOIN credit_events e ON e.id = h.credit_events_id
  WHERE e.type = 'usage'
  GROUP BY 1, 2
),
units AS (
  SELECT service_type, month, CAST(count(*) AS BIGINT) AS service_count FROM (
    SELECT 'faceless' AS service_type, date_trunc('month', timezone('UTC', created_at)) AS month FROM facelesses
    UNION ALL
    SELECT 'real_clone', date_trunc('month', timezone('UTC', created_at)) FROM real_clones
    UNION ALL
    SELECT 'caption', date_trunc('month', timezone('UTC', created_at)) FROM captions
  ) GROUP BY 1, 2
)
SELECT s.service_type, s.month, s.total_credits_spent, u.service_count,
       s.total_credits_spent / u.service_count AS avg_credits_per_unit
FROM spend s LEFT JOIN units u ON u.service_type = s.service_type AND u.month = s.month
