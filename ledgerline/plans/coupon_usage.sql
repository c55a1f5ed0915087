-- Users of each coupon code and the money they brought.
WITH people AS (SELECT DISTINCT id, lower(trim(promo_code)) AS code FROM users),
newest AS (SELECT * FROM ${include:_newest_charges}), spent AS (
  SELECT customer, sum(coalesce(amount_captured, 0) - coalesce(amount_refunded, 0)) AS cents FROM newest WHERE paid GROUP BY 1
)
SELECT c.id AS coupon_id, c.stripe_id AS code, count(p.id) AS users, count(s.cents) AS paying_users,
       CAST(coalesce(sum(s.cents), 0) AS BIGINT) AS net_revenue_cents,
       round(count(p.id) * 100.0 / (SELECT count(*) FROM people), 2) AS adoption_pct
FROM coupons c LEFT JOIN people p ON p.code = lower(trim(c.stripe_id)) LEFT JOIN spent s ON s.customer = CAST(p.id AS VARCHAR)
GROUP BY ALL
