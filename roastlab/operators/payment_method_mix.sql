-- Daily completed orders, buyers, net revenue and revenue share per payment method.
SELECT order_date, payment_method, completed_orders, purchasing_customers, net_revenue,
       CASE WHEN day_total > 0 THEN CAST(CAST((CASE WHEN net_revenue < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) * 10000 + CAST(day_total * 100 AS HUGEINT)) // (2 * CAST(day_total * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS revenue_share
FROM (
    SELECT order_date, payment_method,
           CAST(count(*) AS BIGINT) AS completed_orders,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS purchasing_customers,
           CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
           sum(sum(net_revenue)) OVER (PARTITION BY order_date) AS day_total
    FROM fct_orders
    WHERE status = 'completed'
    GROUP BY order_date, payment_method
)
