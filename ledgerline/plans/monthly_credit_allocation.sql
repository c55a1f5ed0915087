-- Credits granted per user and UTC month: ledger credits with positive amounts whose event kind is not usage.
SELECT CAST(h.user_id AS VARCHAR) AS user_id,
       date_trunc('month', timezone('UTC', h.created_at)) AS month,
       sum(h.amount) AS credits_granted,
       'Unknown' AS plan_tier
FROM credit_histories h
JOIN credit_events e ON e.id = h.credit_events_id
WHERE h.event_type = 'credit' AND h.amount > 0 AND e.type != 'usage'
GROUP BY 1, 2
