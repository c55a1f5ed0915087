-- Unrounded month-over-month MRR change over every monthly row.
WITH k AS (
  SELECT period_start AS month, total_active_subscribers, monthly_mrr,
         lag(monthly_mrr) OVER (ORDER BY period_start) AS prev_month_mrr
  FROM ${include:_unified_numeric} u WHERE period_type = 'monthly'
)
SELECT *, CASE WHEN prev_month_mrr = 0 THEN NULL
               ELSE CAST(monthly_mrr - prev_month_mrr AS DOUBLE) / prev_month_mrr * 100 END AS mrr_growth_pct
FROM k
