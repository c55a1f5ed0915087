-- Captured dollars and charge count per billing customer over all time.
SELECT customer, CAST(sum(amount_captured) AS DOUBLE) / 100 AS lifetime_value,
       CAST(count(*) AS BIGINT) AS captured_charges
FROM charges_view WHERE captured AND customer IS NOT NULL
GROUP BY customer
