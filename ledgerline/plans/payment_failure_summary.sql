-- Monthly attempts, failures, failure rate and the most common failure code of the newest charge versions.
WITH c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS month, paid, failure_code
  FROM ${include:_newest_charges} n
),
codes AS (
  SELECT month, failure_code, count(*) AS n FROM c WHERE NOT paid AND failure_code IS NOT NULL GROUP BY 1, 2
),
top AS (
  SELECT month, failure_code FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, failure_code) AS rn FROM codes
  ) WHERE rn = 1
),
t AS (
  SELECT month, count(*) AS attempts, count(*) FILTER (WHERE NOT paid) AS failed FROM c GROUP BY month
)
SELECT t.month, CAST(t.attempts AS BIGINT) AS attempts, CAST(t.failed AS BIGINT) AS failed,
       ((2 * t.failed * 10000 + t.attempts) // (2 * t.attempts)) / 100.0 AS failure_rate,
       top.failure_code AS top_failure_code
FROM t LEFT JOIN top ON top.month = t.month
