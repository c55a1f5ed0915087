-- Each user's activity in the thirty days from signing up, step by step.
WITH people AS (
  SELECT DISTINCT CAST(id AS VARCHAR) AS id, created_at AS since, created_at + INTERVAL 30 DAY AS until FROM users
  WHERE created_at + INTERVAL 30 DAY <= TIMESTAMPTZ '${as_of} 00:00:00+00'
)
SELECT CAST(date_trunc('month', since) AS DATE) AS signup_month, count(*) AS users,
  count(*) FILTER (id IN (SELECT p.id FROM people p JOIN social_accounts a ON a.user_id = CAST(p.id AS BIGINT)
                          WHERE a.created_at >= since AND a.created_at < until)) AS linked_account,
  count(*) FILTER (id IN (SELECT p.id FROM people p JOIN videos v ON v.user_id = CAST(p.id AS BIGINT)
                          WHERE v.created_at >= since AND v.created_at < until)) AS made_video,
  count(*) FILTER (id IN (SELECT p.id FROM people p JOIN credit_histories h ON h.user_id = CAST(p.id AS BIGINT)
                          JOIN credit_events e ON e.id = h.credit_events_id AND e.type = 'usage'
                          WHERE h.created_at >= since AND h.created_at < until)) AS spent_credits,
  count(*) FILTER (id IN (SELECT p.id FROM people p JOIN charges_view c ON c.customer = p.id AND c.paid
                          WHERE c.created >= since AND c.created < until)) AS paid
FROM people GROUP BY 1
