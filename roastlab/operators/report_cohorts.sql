-- Cohort retention card.
SELECT cohort_month, months_since_first_purchase, active_customers, completed_orders, net_revenue
FROM customer_cohorts
ORDER BY cohort_month, months_since_first_purchase
