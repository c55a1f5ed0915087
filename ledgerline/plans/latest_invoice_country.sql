-- Each customer's country from the latest invoice (created, then id, descending) that names one.
SELECT customer, account_country, id AS invoice_id, created AS invoice_created
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer ORDER BY created DESC, id DESC) AS rn
  FROM invoices_view WHERE customer IS NOT NULL AND account_country IS NOT NULL
) WHERE rn = 1
