-- The staged plans table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("object" AS VARCHAR) AS "object",
  CAST("active" AS BOOLEAN) AS "active",
  CAST("billing_scheme" AS VARCHAR) AS "billing_scheme",
  CAST("usage_type" AS VARCHAR) AS "usage_type",
  CAST("aggregate_usage" AS VARCHAR) AS "aggregate_usage",
  CAST("amount" AS BIGINT) AS "amount",
  CAST("amount_decimal" AS VARCHAR) AS "amount_decimal",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("interval" AS VARCHAR) AS "interval",
  CAST("interval_count" AS BIGINT) AS "interval_count",
  CAST("trial_period_days" AS BIGINT) AS "trial_period_days",
  CAST("tiers_mode" AS VARCHAR) AS "tiers_mode",
  CAST("transform_usage" AS VARCHAR) AS "transform_usage",
  CAST("nickname" AS VARCHAR) AS "nickname",
  CAST("product" AS VARCHAR) AS "product",
  CAST("livemode" AS BOOLEAN) AS "livemode",
  CAST("metadata_" AS VARCHAR) AS "metadata_",
  CAST("raw_data" AS VARCHAR) AS "raw_data",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM plans
