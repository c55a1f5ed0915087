-- The staged subscriptions table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("customer" AS VARCHAR) AS "customer",
  CAST("product" AS VARCHAR) AS "product",
  CAST("quantity" AS BIGINT) AS "quantity",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("description" AS VARCHAR) AS "description",
  CAST("status" AS VARCHAR) AS "status",
  CAST("collection_method" AS VARCHAR) AS "collection_method",
  CAST("interval" AS VARCHAR) AS "interval",
  CAST("items_data" AS VARCHAR) AS "items_data",
  CAST("plan_data" AS VARCHAR) AS "plan_data",
  CAST("cancellation_details" AS VARCHAR) AS "cancellation_details",
  CAST("livemode" AS BOOLEAN) AS "livemode",
  CAST("metadata_" AS VARCHAR) AS "metadata_",
  CAST("raw_data" AS VARCHAR) AS "raw_data",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("start_date" AS TIMESTAMPTZ) AS "start_date",
  CAST("current_period_start" AS TIMESTAMPTZ) AS "current_period_start",
  CAST("current_period_end" AS TIMESTAMPTZ) AS "current_period_end",
  CAST("trial_start" AS TIMESTAMPTZ) AS "trial_start",
  CAST("trial_end" AS TIMESTAMPTZ) AS "trial_end",
  CAST("cancel_at" AS TIMESTAMPTZ) AS "cancel_at",
  CAST("canceled_at" AS TIMESTAMPTZ) AS "canceled_at",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM subscriptions
