-- Each subscription id at its newest version (greatest updated_at, then received_at); remaining ties between
-- different rows go to the greatest row, column by column in table order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    updated_at DESC NULLS LAST, received_at DESC NULLS LAST, "stripe_id" DESC NULLS LAST,
    "customer" DESC NULLS LAST, "product" DESC NULLS LAST, "quantity" DESC NULLS LAST,
    "currency" DESC NULLS LAST, "description" DESC NULLS LAST, "status" DESC NULLS LAST,
    "collection_method" DESC NULLS LAST, "interval" DESC NULLS LAST, "items_data" DESC NULLS LAST,
    "plan_data" DESC NULLS LAST, "cancellation_details" DESC NULLS LAST, "livemode" DESC NULLS LAST,
    "metadata_" DESC NULLS LAST, "raw_data" DESC NULLS LAST, "created" DESC NULLS LAST,
    "start_date" DESC NULLS LAST, "current_period_start" DESC NULLS LAST,
    "current_period_end" DESC NULLS LAST, "trial_start" DESC NULLS LAST, "trial_end" DESC NULLS LAST,
    "cancel_at" DESC NULLS LAST, "canceled_at" DESC NULLS LAST, "received_at" DESC NULLS LAST,
    "updated_at" DESC NULLS LAST) AS rn
  FROM subscriptions WHERE id IS NOT NULL
) WHERE rn = 1
