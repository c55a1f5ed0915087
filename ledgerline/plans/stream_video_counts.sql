-- Per-user monthly video counts by type over the distinct video ids.
WITH v AS (SELECT DISTINCT ON (id) * FROM videos)
SELECT CAST(user_id AS VARCHAR) AS user_id,
       CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE type = 'faceless') AS BIGINT) AS faceless,
       CAST(count(*) FILTER (WHERE type = 'real_clone') AS BIGINT) AS real_clone,
       CAST(count(*) FILTER (WHERE type NOT IN ('faceless', 'real_clone')) AS BIGINT) AS other,
       CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS untyped
FROM v GROUP BY 1, 2
