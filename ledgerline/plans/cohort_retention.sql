-- Share of each first-payment monthly cohort before ${as_of}'s month still paying k months later.
WITH p AS (SELECT year(DATE '${as_of}') * 12 + month(DATE '${as_of}') - 1 AS m0),
c AS (
  SELECT customer,
         min(year(timezone('UTC', created)) * 12 + month(timezone('UTC', created)) - 1) AS cohort,
         max(year(timezone('UTC', created)) * 12 + month(timezone('UTC', created)) - 1) AS last
  FROM charges_view
  WHERE paid AND customer IS NOT NULL
    AND timezone('UTC', created) < CAST(date_trunc('month', DATE '${as_of}') AS TIMESTAMP)
  GROUP BY customer
),
grid AS (
  SELECT cohort, unnest(generate_series(0, p.m0 - 1 - cohort)) AS k FROM (SELECT DISTINCT cohort FROM c) CROSS JOIN p
)
SELECT make_date(CAST(g.cohort // 12 AS INTEGER), CAST(g.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(g.k AS BIGINT) AS months_since,
       CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE c.last >= g.cohort + g.k) AS BIGINT) AS retained_customers,
       ((2 * count(*) FILTER (WHERE c.last >= g.cohort + g.k) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS retention_pct
FROM grid g JOIN c ON c.cohort = g.cohort
GROUP BY g.cohort, g.k
