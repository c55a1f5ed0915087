-- Monthly collected cents and paying customers per plan tier of each customer's primary subscription.
WITH tiers AS (
  SELECT customer, min(plan_tier) AS plan_tier FROM ${include:primary_subscription} p
  WHERE plan_tier IS NOT NULL GROUP BY customer
)
SELECT CAST(date_trunc('month', timezone('UTC', c.created)) AS DATE) AS month,
       coalesce(t.plan_tier, 'Unassigned') AS plan_tier,
       CAST(sum(c.amount_captured) AS BIGINT) AS revenue_cents,
       CAST(count(DISTINCT c.customer) AS BIGINT) AS paying_customers
FROM charges_view c LEFT JOIN tiers t ON t.customer = c.customer
WHERE c.paid AND c.customer IS NOT NULL
GROUP BY 1, 2
