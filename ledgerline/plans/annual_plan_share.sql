-- Annual-plan subscribers among monthly plus annual subscribers per period from ${since}, two decimals.
SELECT period_year, period_type, monthly_active_subscribers, annual_active_subscribers,
       CASE WHEN monthly_active_subscribers + annual_active_subscribers = 0 THEN NULL
            ELSE ((2 * annual_active_subscribers * 10000 + monthly_active_subscribers + annual_active_subscribers)
                  // (2 * (monthly_active_subscribers + annual_active_subscribers))) / 100.0 END AS annual_subscriber_pct
FROM ${include:_unified_numeric} u
WHERE period_start >= DATE '${since}'
