-- Year-over-year ARR growth over the annual rows, percent to two decimals.
WITH k AS (
  SELECT period_year, total_active_subscribers, annual_recurring_revenue, total_arpu,
         lag(annual_recurring_revenue) OVER (ORDER BY period_year) AS prev_year_arr
  FROM ${include:_unified_numeric} u WHERE period_type = 'annual'
)
SELECT *, CASE WHEN prev_year_arr IS NULL OR prev_year_arr = 0 THEN NULL
               ELSE sign(annual_recurring_revenue - prev_year_arr) * sign(prev_year_arr)
                    * ((2 * abs(annual_recurring_revenue - prev_year_arr) * 10000 + abs(prev_year_arr)) // (2 * abs(prev_year_arr)))
                    / 100.0 END AS arr_growth_pct
FROM k
