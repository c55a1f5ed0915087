-- Monthly rows of the churn report for ${as_of}, without the total row, newest first.
SELECT churn_month, churned_customers_count, total_churned_value, avg_customer_value,
       payment_failure_churn_pct, voluntary_churn_pct
FROM ${include:customer_churn_analysis} c
WHERE churn_month != 'TOTAL'
ORDER BY churn_month DESC
