-- The staged credit_events table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "credit_event_id",
  CAST("name" AS VARCHAR) AS "credit_event_name",
  CAST("type" AS VARCHAR) AS "event_type",
  CAST("calculation_type" AS VARCHAR) AS "calculation_type",
  CAST("value" AS DOUBLE) AS "value",
  CAST("min_amount" AS DOUBLE) AS "min_amount",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at_ts",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at_ts"
FROM credit_events
