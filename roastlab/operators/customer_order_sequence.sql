-- Completed orders numbered per customer by (order_ts, order_id), with the cohort month.
SELECT
    order_id, customer_id, order_ts, order_date, order_month, net_revenue,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS BIGINT) AS completed_order_number,
    min(order_date) OVER (PARTITION BY customer_id) AS first_order_date,
    CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
FROM order_totals
WHERE status = 'completed'
