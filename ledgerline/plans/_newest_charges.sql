-- Each charge id at its newest version (greatest updated_at, then received_at); remaining ties between
-- different rows go to the greatest row, column by column in table order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    updated_at DESC NULLS LAST, received_at DESC NULLS LAST, "stripe_id" DESC NULLS LAST,
    "amount" DESC NULLS LAST, "amount_captured" DESC NULLS LAST, "amount_refunded" DESC NULLS LAST,
    "balance_transaction" DESC NULLS LAST, "captured" DESC NULLS LAST, "currency" DESC NULLS LAST,
    "customer" DESC NULLS LAST, "description" DESC NULLS LAST, "disputed" DESC NULLS LAST,
    "paid" DESC NULLS LAST, "refunded" DESC NULLS LAST, "status" DESC NULLS LAST,
    "payment_intent" DESC NULLS LAST, "payment_method" DESC NULLS LAST,
    "payment_method_details" DESC NULLS LAST, "failure_balance_transaction" DESC NULLS LAST,
    "failure_code" DESC NULLS LAST, "failure_message" DESC NULLS LAST, "invoice" DESC NULLS LAST,
    "outcome_network_status" DESC NULLS LAST, "outcome_risk_level" DESC NULLS LAST,
    "receipt_url" DESC NULLS LAST, "livemode" DESC NULLS LAST, "created" DESC NULLS LAST,
    "received_at" DESC NULLS LAST, "updated_at" DESC NULLS LAST) AS rn
  FROM charges_view WHERE id IS NOT NULL
) WHERE rn = 1
