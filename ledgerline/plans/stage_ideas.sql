-- The staged ideas table: every raw row, each listed column cast to its staged type.
SELECT
  CAST("id" AS VARCHAR) AS "idea_id",
  CAST("keyword_id" AS VARCHAR) AS "keyword_id",
  CAST("title" AS VARCHAR) AS "idea_title",
  CAST("slug" AS VARCHAR) AS "idea_slug",
  CAST("type" AS VARCHAR) AS "idea_type",
  CAST("trend" AS VARCHAR) AS "trend_status",
  CAST("country" AS VARCHAR) AS "country_code",
  CAST("currency" AS VARCHAR) AS "currency_code",
  CAST("locale" AS VARCHAR) AS "locale",
  CAST("volume" AS BIGINT) AS "search_volume",
  CAST("cpc" AS DOUBLE) AS "cost_per_click",
  CAST("competition" AS DOUBLE) AS "competition_score",
  CAST("competition_label" AS VARCHAR) AS "competition_label",
  CAST("total_results" AS BIGINT) AS "total_results",
  CAST("public" AS BOOLEAN) AS "is_public",
  CAST("trends" AS VARCHAR) AS "trends_json",
  CAST("valid_until" AS TIMESTAMPTZ) AS "valid_until_ts",
  CAST("deleted_at" AS TIMESTAMPTZ) AS "deleted_at_ts",
  CAST("created_at" AS TIMESTAMPTZ) AS "created_at_ts",
  CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at_ts"
FROM ideas
