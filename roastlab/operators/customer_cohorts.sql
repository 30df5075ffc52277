-- Retention per (cohort month, order month) with any completed order.
SELECT
    cohort_month, order_month,
    CAST((year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month) AS INTEGER)
        AS months_since_first_purchase,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
    CAST(count(*) AS BIGINT) AS completed_orders,
    CAST(sum(net_revenue) AS DECIMAL(14,2)) AS net_revenue
FROM customer_order_sequence
GROUP BY cohort_month, order_month
