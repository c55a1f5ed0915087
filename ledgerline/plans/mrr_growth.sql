-- Month-over-month MRR growth from ${since}, percent to two decimals; the date filter applies before the lag.
WITH k AS (
  SELECT period_start AS month, total_active_subscribers, monthly_mrr,
         lag(monthly_mrr) OVER (ORDER BY period_start) AS prev_month_mrr
  FROM ${include:_unified_numeric} u
  WHERE period_type = 'monthly' AND period_start >= DATE '${since}'
)
SELECT *, CASE WHEN prev_month_mrr IS NULL OR prev_month_mrr = 0 THEN NULL
               ELSE sign(monthly_mrr - prev_month_mrr) * sign(prev_month_mrr)
                    * ((2 * abs(monthly_mrr - prev_month_mrr) * 10000 + abs(prev_month_mrr)) // (2 * abs(prev_month_mrr)))
                    / 100.0 END AS mrr_growth_pct
FROM k
