-- Failed charges per month and how many were followed by a paid charge of the customer within seven days.
WITH f AS (
  SELECT id, customer, created FROM ${include:_newest_charges} n WHERE NOT paid AND customer IS NOT NULL
),
r AS (
  SELECT f.id, bool_or(c.id IS NOT NULL) AS recovered
  FROM f LEFT JOIN charges_view c
    ON c.customer = f.customer AND c.paid AND c.created > f.created AND c.created <= f.created + INTERVAL 7 DAY
  GROUP BY f.id
)
SELECT CAST(date_trunc('month', timezone('UTC', f.created)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS failed_charges,
       CAST(count(*) FILTER (WHERE r.recovered) AS BIGINT) AS recovered,
       ((2 * count(*) FILTER (WHERE r.recovered) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS recovery_pct
FROM f JOIN r ON r.id = f.id
GROUP BY 1
