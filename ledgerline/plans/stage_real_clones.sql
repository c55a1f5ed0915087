-- The staged real_clones table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("user_id" AS VARCHAR) AS "user_id",
  CAST("footage_id" AS VARCHAR) AS "footage_id",
  CAST("voice_id" AS VARCHAR) AS "voice_id",
  CAST("avatar_id" AS VARCHAR) AS "avatar_id",
  CAST("retries" AS BIGINT) AS "retries",
  CAST("synced_at" AS TIMESTAMPTZ) AS "synced_at",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at",
  CAST("background" AS VARCHAR) AS "background",
  CAST("provider" AS VARCHAR) AS "provider",
  CAST("script" AS VARCHAR) AS "script",
  CAST("status" AS VARCHAR) AS "status"
FROM real_clones
