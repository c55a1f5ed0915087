-- Each customer's scores from the share of customers that are strictly worse.
WITH newest AS (SELECT * FROM ${include:_newest_charges}), c AS (
  SELECT customer, date_diff('day', CAST(max(created) AS DATE), DATE '${as_of}') AS recency_days, count(*) AS frequency,
         CAST(sum(coalesce(amount_captured, 0)) AS BIGINT) AS monetary_cents
  FROM newest WHERE paid AND customer IS NOT NULL AND created < TIMESTAMPTZ '${as_of} 00:00:00+00' GROUP BY 1
)
SELECT customer, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary_cents,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY monetary_cents) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
