-- Trials per month of trial start and how many converted to a paid charge within seven days of the trial end.
WITH t AS (
  SELECT id, customer, trial_start, trial_end FROM ${include:_newest_subscriptions} s
  WHERE trial_start IS NOT NULL AND trial_end IS NOT NULL AND trial_start < trial_end
),
conv AS (
  SELECT t.id, bool_or(c.id IS NOT NULL) AS converted
  FROM t LEFT JOIN charges_view c
    ON c.customer = t.customer AND c.paid AND c.created >= t.trial_start
   AND c.created < t.trial_end + INTERVAL 7 DAY
  GROUP BY t.id
)
SELECT CAST(date_trunc('month', timezone('UTC', t.trial_start)) AS DATE) AS trial_month,
       CAST(count(*) AS BIGINT) AS trials,
       CAST(count(*) FILTER (WHERE conv.converted) AS BIGINT) AS converted,
       ((2 * count(*) FILTER (WHERE conv.converted) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS conversion_pct
FROM t JOIN conv ON conv.id = t.id
GROUP BY 1
