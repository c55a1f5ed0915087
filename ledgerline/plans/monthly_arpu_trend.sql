-- Monthly-plan revenue per monthly subscriber, unrounded, per month from ${since}.
SELECT month, total_active_subscribers, total_revenue,
       CASE WHEN monthly_active_subscribers = 0 THEN NULL
            ELSE CAST(monthly_revenue AS DOUBLE) / monthly_active_subscribers END AS monthly_arpu
FROM ${include:_monthly_numeric} m
WHERE month >= DATE '${since}'
