-- Each customer's primary subscription (status priority, then start, creation and id descending) and its plan.
WITH ranked AS (
  SELECT customer, id, status,
         CASE WHEN json_valid(plan_data) THEN json_extract_string(plan_data, '$.id') END AS plan_key,
         row_number() OVER (PARTITION BY customer ORDER BY
           CASE status WHEN 'active' THEN 1 WHEN 'trialing' THEN 2 WHEN 'past_due' THEN 3 ELSE 4 END,
           start_date DESC NULLS LAST, created DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM subscriptions WHERE customer IS NOT NULL
)
SELECT r.customer, r.id AS subscription_id, r.status, r.plan_key,
       coalesce(pl.nickname, pl.stripe_id) AS plan_name,
       pl.interval AS billing_interval,
       CASE WHEN pl.stripe_id IS NULL THEN NULL
            WHEN pl.interval = 'month' AND pl.amount >= 5000 THEN 'Pro'
            WHEN pl.interval = 'month' AND pl.amount < 5000 THEN 'Basic'
            WHEN pl.interval = 'year' THEN 'Enterprise'
            ELSE 'Other' END AS plan_tier
FROM ranked r LEFT JOIN plans pl ON pl.stripe_id = r.plan_key
WHERE r.rn = 1
