-- Every period with total subscribers, revenue, ARPU and MRR (monthly rows) or ARR (annual rows).
SELECT period_start, period_type, total_active_subscribers, total_revenue, total_arpu,
       CASE WHEN period_type = 'monthly' THEN monthly_mrr ELSE annual_recurring_revenue END AS recurring_revenue
FROM ${include:_unified_numeric} u
