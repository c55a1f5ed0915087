-- Unrounded year-over-year change of total revenue over the five yearly rows.
WITH k AS (
  SELECT period_start AS year, total_active_subscribers, total_revenue, total_arpu,
         lag(total_revenue) OVER (ORDER BY period_start) AS prev_year_revenue
  FROM ${include:_unified_numeric} u WHERE period_type = 'annual'
)
SELECT *, CASE WHEN prev_year_revenue = 0 THEN NULL
               ELSE CAST(total_revenue - prev_year_revenue AS DOUBLE) / prev_year_revenue * 100 END AS revenue_growth_pct
FROM k
