-- Paid charges, refunded charges, refund rate and captured and refunded cents per month, newest charge versions.
SELECT CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS paid_charges,
       CAST(count(*) FILTER (WHERE coalesce(amount_refunded, 0) > 0) AS BIGINT) AS refunded_charges,
       ((2 * count(*) FILTER (WHERE coalesce(amount_refunded, 0) > 0) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS refund_rate,
       CAST(sum(amount_captured) AS BIGINT) AS captured_cents,
       CAST(sum(amount_refunded) AS BIGINT) AS refunded_cents
FROM ${include:_newest_charges} c
WHERE paid
GROUP BY 1
