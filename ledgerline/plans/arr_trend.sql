-- Unrounded year-over-year ARR change over the annual rows.
WITH k AS (
  SELECT period_year, total_active_subscribers, annual_recurring_revenue, total_arpu,
         lag(annual_recurring_revenue) OVER (ORDER BY period_year) AS prev_year_arr
  FROM ${include:_unified_numeric} u WHERE period_type = 'annual'
)
SELECT *, CASE WHEN prev_year_arr = 0 THEN NULL
               ELSE CAST(annual_recurring_revenue - prev_year_arr AS DOUBLE) / prev_year_arr * 100 END AS arr_growth_pct
FROM k
