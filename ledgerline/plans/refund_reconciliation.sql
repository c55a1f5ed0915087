-- Refunded amounts of charges and of succeeded refund records, side by side, where they differ.
WITH billed AS (
  SELECT * FROM charges_view
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST) = 1
), newest AS (
  SELECT * FROM refunds
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST) = 1
), recorded AS (
  SELECT charge, sum(coalesce(amount, 0)) AS cents FROM newest WHERE status = 'succeeded' GROUP BY 1
)
SELECT coalesce(c.id, r.charge) AS charge_id, c.customer, CAST(coalesce(c.amount_refunded, 0) AS BIGINT) AS charge_cents,
       CAST(coalesce(r.cents, 0) AS BIGINT) AS recorded_cents,
       CAST(coalesce(c.amount_refunded, 0) - coalesce(r.cents, 0) AS BIGINT) AS difference_cents,
       CASE WHEN c.id IS NULL THEN 'unknown_charge' WHEN r.cents IS NULL THEN 'missing_refund' ELSE 'amount_mismatch' END AS issue
FROM billed c FULL JOIN recorded r ON r.charge = c.id
WHERE coalesce(c.amount_refunded, 0) <> coalesce(r.cents, 0)
