-- Every paid charge expanded into the months it covers under each of its customer's subscription plans.
WITH j AS (
  SELECT c.id AS charge_id, c.customer, pl.interval,
         year(timezone('UTC', c.created)) * 12 + month(timezone('UTC', c.created)) - 1 AS idx,
         c.amount_captured AS amount_cents,
         CASE WHEN pl.interval = 'year' THEN pl.interval_count * 12
              WHEN pl.interval = 'month' THEN pl.interval_count ELSE 1 END AS k
  FROM charges_view c
  JOIN subscriptions s ON s.customer = c.customer
  JOIN plans pl
    ON pl.stripe_id = CASE WHEN json_valid(s.plan_data) THEN json_extract_string(s.plan_data, '$.id') END
  WHERE c.paid
),
e AS (SELECT *, unnest(generate_series(idx, idx + k)) AS m FROM j WHERE k IS NOT NULL)
SELECT charge_id, customer,
       CASE WHEN interval = 'month' THEN 'Monthly' WHEN interval = 'year' THEN 'Annual'
            ELSE upper(substr(interval, 1, 1)) || lower(substr(interval, 2)) END AS billing_cycle,
       make_date(CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1) AS covered_month,
       amount_cents
FROM e
