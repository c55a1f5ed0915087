-- The staged refunds table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("object" AS VARCHAR) AS "object",
  CAST("amount" AS BIGINT) AS "amount",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("balance_transaction" AS VARCHAR) AS "balance_transaction",
  CAST("charge" AS VARCHAR) AS "charge",
  CAST("payment_intent" AS VARCHAR) AS "payment_intent",
  CAST("source_transfer_reversal" AS VARCHAR) AS "source_transfer_reversal",
  CAST("transfer_reversal" AS VARCHAR) AS "transfer_reversal",
  CAST("reason" AS VARCHAR) AS "reason",
  CAST("status" AS VARCHAR) AS "status",
  CAST("receipt_number" AS VARCHAR) AS "receipt_number",
  CAST("metadata_" AS VARCHAR) AS "metadata_",
  CAST("raw_data" AS VARCHAR) AS "raw_data",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM refunds
