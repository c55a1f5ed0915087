-- The staged coupons table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("stripe_id" AS VARCHAR) AS "stripe_id",
  CAST("object" AS VARCHAR) AS "object",
  CAST("amount_off" AS BIGINT) AS "amount_off",
  CAST("percent_off" AS DOUBLE) AS "percent_off",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("duration" AS VARCHAR) AS "duration",
  CAST("duration_in_months" AS BIGINT) AS "duration_in_months",
  CAST("max_redemptions" AS BIGINT) AS "max_redemptions",
  CAST("times_redeemed" AS BIGINT) AS "times_redeemed",
  CAST("valid" AS BOOLEAN) AS "valid",
  CAST("name" AS VARCHAR) AS "name",
  CAST("metadata_" AS VARCHAR) AS "metadata_",
  CAST("livemode" AS BOOLEAN) AS "livemode",
  CAST("raw_data" AS VARCHAR) AS "raw_data",
  CAST("created" AS TIMESTAMPTZ) AS "created",
  CAST("redeem_by" AS TIMESTAMPTZ) AS "redeem_by",
  CAST("received_at" AS TIMESTAMPTZ) AS "received_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM coupons
