-- Current subscriptions and customers per status and plan tier.
SELECT s.status,
       coalesce(CASE WHEN pl.stripe_id IS NULL THEN NULL
                     WHEN pl.interval = 'month' AND pl.amount >= 5000 THEN 'Pro'
                     WHEN pl.interval = 'month' AND pl.amount < 5000 THEN 'Basic'
                     WHEN pl.interval = 'year' THEN 'Enterprise' ELSE 'Other' END, 'Unmatched') AS plan_tier,
       CAST(count(DISTINCT s.id) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT s.customer) AS BIGINT) AS customers
FROM ${include:_newest_subscriptions} s
LEFT JOIN plans pl
  ON pl.stripe_id = CASE WHEN json_valid(s.plan_data) THEN json_extract_string(s.plan_data, '$.id') END
GROUP BY 1, 2
