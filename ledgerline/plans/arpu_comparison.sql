-- Annual-plan ARPU over monthly-plan ARPU, two decimals, per period with subscribers.
SELECT period_start, period_type, monthly_arpu, annual_arpu, total_arpu,
       CASE WHEN annual_arpu > 0 AND monthly_arpu > 0
            THEN ((2 * annual_arpu * 100 + monthly_arpu) // (2 * monthly_arpu)) / 100.0 END AS annual_to_monthly_arpu_ratio
FROM ${include:_unified_numeric} u
WHERE total_active_subscribers > 0
