-- Status validity intervals of every subscription from its distinct snapshots ordered by updated_at.
WITH v AS (
  SELECT DISTINCT id AS subscription_id, customer, status, updated_at
  FROM subscriptions WHERE updated_at IS NOT NULL AND id IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS prev
  FROM v WINDOW w AS (PARTITION BY subscription_id ORDER BY updated_at, status, customer)
),
opened AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT subscription_id, customer, status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at, status, customer) AS valid_to,
       lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at, status, customer) IS NULL AS is_current
FROM opened
