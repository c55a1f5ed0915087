-- The staged captions table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("user_id" AS VARCHAR) AS "user_id",
  CAST("model_id" AS VARCHAR) AS "model_id",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at",
  CAST("content" AS VARCHAR) AS "content",
  CAST("model_type" AS VARCHAR) AS "model_type",
  CAST("provider" AS VARCHAR) AS "provider"
FROM captions
