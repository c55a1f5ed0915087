-- The staged credit_histories table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "credit_history_id",
  CAST("user_id" AS VARCHAR) AS "user_id",
  CAST("credit_events_id" AS VARCHAR) AS "credit_event_id",
  CAST("creditable_type" AS VARCHAR) AS "creditable_type",
  CAST("creditable_id" AS VARCHAR) AS "creditable_id",
  CAST("description" AS VARCHAR) AS "description",
  CAST("label" AS VARCHAR) AS "label",
  CAST("calculative_index" AS BIGINT) AS "calculative_index",
  CAST("event_value" AS VARCHAR) AS "event_value",
  CAST("amount" AS DOUBLE) AS "amount",
  CAST("previous_amount" AS DOUBLE) AS "previous_amount",
  CAST("event_type" AS VARCHAR) AS "credit_history_event_type",
  CAST("meta" AS VARCHAR) AS "meta_data",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at_ts",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at_ts"
FROM credit_histories
