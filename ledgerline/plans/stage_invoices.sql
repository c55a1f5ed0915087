-- The staged invoices_view table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("object" AS VARCHAR) AS "object",
  CAST("account_country" AS VARCHAR) AS "account_country",
  CAST("account_name" AS VARCHAR) AS "account_name",
  CAST("amount_due" AS BIGINT) AS "amount_due",
  CAST("amount_paid" AS BIGINT) AS "amount_paid",
  CAST("amount_remaining" AS BIGINT) AS "amount_remaining",
  CAST("amount_shipping" AS BIGINT) AS "amount_shipping",
  CAST("subtotal" AS BIGINT) AS "subtotal",
  CAST("subtotal_excluding_tax" AS BIGINT) AS "subtotal_excluding_tax",
  CAST("tax" AS BIGINT) AS "tax",
  CAST("total" AS BIGINT) AS "total",
  CAST("total_excluding_tax" AS BIGINT) AS "total_excluding_tax",
  CAST("total_tax_amounts" AS VARCHAR) AS "total_tax_amounts",
  CAST("post_payment_credit_notes_amount" AS BIGINT) AS "post_payment_credit_notes_amount",
  CAST("pre_payment_credit_notes_amount" AS BIGINT) AS "pre_payment_credit_notes_amount",
  CAST("attempt_count" AS BIGINT) AS "attempt_count",
  CAST("auto_advance" AS BOOLEAN) AS "auto_advance",
  CAST("automatic_tax" AS VARCHAR) AS "automatic_tax",
  CAST("billing_reason" AS VARCHAR) AS "billing_reason",
  CAST("collection_method" AS VARCHAR) AS "collection_method",
  CAST("customer" AS VARCHAR) AS "customer",
  CAST("customer_tax_exempt" AS VARCHAR) AS "customer_tax_exempt",
  CAST("customer_tax_ids" AS VARCHAR) AS "customer_tax_ids",
  CAST("default_tax_rates" AS VARCHAR) AS "default_tax_rates",
  CAST("description" AS VARCHAR) AS "description",
  CAST("ending_balance" AS BIGINT) AS "ending_balance",
  CAST("lines_data" AS VARCHAR) AS "lines_data",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("livemode" AS BOOLEAN) AS "livemode",
  CAST("metadata_" AS VARCHAR) AS "metadata_",
  CAST("status" AS VARCHAR) AS "status",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("due_date" AS TIMESTAMPTZ) AS "due_date",
  CAST("effective_at" AS TIMESTAMPTZ) AS "effective_at",
  CAST("next_payment_attempt" AS TIMESTAMPTZ) AS "next_payment_attempt",
  CAST("period_end" AS TIMESTAMPTZ) AS "period_end",
  CAST("period_start" AS TIMESTAMPTZ) AS "period_start",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM invoices_view
