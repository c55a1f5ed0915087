-- Paid charges, gross, refunded and net cents per UTC day, each charge at its newest version.
SELECT CAST(timezone('UTC', created) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS paid_charges,
       CAST(sum(amount_captured) AS BIGINT) AS gross_cents,
       CAST(sum(amount_refunded) AS BIGINT) AS refunded_cents,
       CAST(sum(amount_captured) - sum(amount_refunded) AS BIGINT) AS net_cents
FROM ${include:_newest_charges} c
WHERE paid
GROUP BY 1
