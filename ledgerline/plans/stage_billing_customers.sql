-- The staged customers_view table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("object" AS VARCHAR) AS "object",
  CAST("balance" AS BIGINT) AS "balance",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("default_source" AS VARCHAR) AS "default_source",
  CAST("delinquent" AS BOOLEAN) AS "delinquent",
  CAST("description" AS VARCHAR) AS "description",
  CAST("discount" AS VARCHAR) AS "discount",
  CAST("invoice_prefix" AS VARCHAR) AS "invoice_prefix",
  CAST("invoice_settings" AS VARCHAR) AS "invoice_settings",
  CAST("next_invoice_sequence" AS BIGINT) AS "next_invoice_sequence",
  CAST("preferred_locales" AS VARCHAR) AS "preferred_locales",
  CAST("shipping" AS VARCHAR) AS "shipping",
  CAST("tax_exempt" AS VARCHAR) AS "tax_exempt",
  CAST("livemode" AS BOOLEAN) AS "livemode",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM customers_view
