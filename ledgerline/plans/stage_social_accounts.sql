-- The staged social_accounts table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "social_account_id",
  CAST("user_id" AS VARCHAR) AS "user_id",
  CAST("provider" AS VARCHAR) AS "provider_name",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at_ts",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at_ts"
FROM social_accounts
