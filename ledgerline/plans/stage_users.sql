-- The staged users table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "user_id",
  CAST("plan_id" AS VARCHAR) AS "plan_id",
  CAST("provider" AS VARCHAR) AS "account_provider",
  CAST("registration_code" AS VARCHAR) AS "registration_code",
  CAST("promo_code" AS VARCHAR) AS "promo_code",
  CAST("user_type" AS VARCHAR) AS "user_type",
  CAST("remaining_credit_amount" AS BIGINT) AS "remaining_credit_amount",
  CAST("monthly_credit_amount" AS BIGINT) AS "monthly_credit_amount",
  CAST("extra_credits" AS BIGINT) AS "extra_credits",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at_ts",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at_ts"
FROM users
