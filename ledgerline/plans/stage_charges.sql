-- The staged charges_view table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("amount" AS BIGINT) AS "amount",
  CAST("amount_captured" AS BIGINT) AS "amount_captured",
  CAST("amount_refunded" AS BIGINT) AS "amount_refunded",
  CAST("balance_transaction" AS VARCHAR) AS "balance_transaction",
  CAST("captured" AS BOOLEAN) AS "captured",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("customer" AS VARCHAR) AS "customer",
  CAST("description" AS VARCHAR) AS "description",
  CAST("disputed" AS BOOLEAN) AS "disputed",
  CAST("paid" AS BOOLEAN) AS "paid",
  CAST("refunded" AS BOOLEAN) AS "refunded",
  CAST("status" AS VARCHAR) AS "status",
  CAST("payment_intent" AS VARCHAR) AS "payment_intent",
  CAST("payment_method" AS VARCHAR) AS "payment_method",
  CAST("payment_method_details" AS VARCHAR) AS "payment_method_details",
  CAST("failure_balance_transaction" AS VARCHAR) AS "failure_balance_transaction",
  CAST("failure_code" AS VARCHAR) AS "failure_code",
  CAST("failure_message" AS VARCHAR) AS "failure_message",
  CAST("invoice" AS VARCHAR) AS "invoice",
  CAST("outcome_network_status" AS VARCHAR) AS "outcome_network_status",
  CAST("outcome_risk_level" AS VARCHAR) AS "outcome_risk_level",
  CAST("receipt_url" AS VARCHAR) AS "receipt_url",
  CAST("livemode" AS BOOLEAN) AS "livemode",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM charges_view
