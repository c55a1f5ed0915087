-- Payment-failure and voluntary churn rates per month with churn, one decimal.
SELECT churn_month, payment_failure_churns, voluntary_churns, churned_customers_count,
       ((2 * payment_failure_churns * 1000 + churned_customers_count) // (2 * churned_customers_count)) / 10.0 AS payment_failure_rate,
       ((2 * voluntary_churns * 1000 + churned_customers_count) // (2 * churned_customers_count)) / 10.0 AS voluntary_churn_rate
FROM ${include:customer_churn_analysis} c
WHERE churn_month != 'TOTAL' AND churned_customers_count > 0
