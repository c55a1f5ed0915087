-- Credits spent per user, UTC month and service: ledger rows whose event kind is usage.
SELECT CAST(h.user_id AS VARCHAR) AS user_id,
       date_trunc('month', timezone('UTC', h.created_at)) AS month,
       h.creditable_type AS service_type,
       sum(-h.amount) AS credits_spent,
       CAST(count(*) AS BIGINT) AS usage_count
FROM credit_histories h
JOIN credit_events e ON e.id = h.credit_events_id
WHERE e.type = 'usage'
GROUP BY 1, 2, 3
