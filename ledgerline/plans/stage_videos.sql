-- The staged videos table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("user_id" AS VARCHAR) AS "user_id",
  CAST("idea_id" AS VARCHAR) AS "idea_id",
  CAST("scheduler_id" AS VARCHAR) AS "scheduler_id",
  CAST("title" AS VARCHAR) AS "title",
  CAST("provider" AS VARCHAR) AS "provider",
  CAST("type" AS VARCHAR) AS "type",
  CAST("status" AS VARCHAR) AS "status",
  CAST("metadata" AS VARCHAR) AS "metadata",
  CAST("exports" AS VARCHAR) AS "exports",
  CAST("synced_at" AS TIMESTAMPTZ) AS "synced_at",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at"
FROM videos
