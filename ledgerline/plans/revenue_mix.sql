-- Share of revenue from monthly and from annual plans, per period with revenue, two decimals.
SELECT period_start, period_type, monthly_revenue, annual_revenue, total_revenue,
       sign(monthly_revenue) * ((2 * abs(monthly_revenue) * 10000 + total_revenue) // (2 * total_revenue)) / 100.0 AS monthly_revenue_pct,
       sign(annual_revenue) * ((2 * abs(annual_revenue) * 10000 + total_revenue) // (2 * total_revenue)) / 100.0 AS annual_revenue_pct
FROM ${include:_unified_numeric} u
WHERE total_revenue > 0
