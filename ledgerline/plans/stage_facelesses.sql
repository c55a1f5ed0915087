-- The staged facelesses table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("user_id" AS VARCHAR) AS "user_id",
  CAST("video_id" AS VARCHAR) AS "video_id",
  CAST("voice_id" AS VARCHAR) AS "voice_id",
  CAST("background_id" AS VARCHAR) AS "background_id",
  CAST("music_id" AS VARCHAR) AS "music_id",
  CAST("watermark_id" AS VARCHAR) AS "watermark_id",
  CAST("estimated_duration" AS BIGINT) AS "estimated_duration",
  CAST("is_transcribed" AS BOOLEAN) AS "is_transcribed",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at",
  CAST("options" AS VARCHAR) AS "options",
  CAST("script" AS VARCHAR) AS "script",
  CAST("type" AS VARCHAR) AS "type",
  CAST("genre" AS VARCHAR) AS "genre"
FROM facelesses
