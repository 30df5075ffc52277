-- Fixed recency, frequency and money bands per customer; 0 without completed orders.
SELECT customer_id,
       CASE WHEN completed_orders > 0 THEN CAST(last_day - last_order_date AS INTEGER) END AS recency_days,
       completed_orders, lifetime_revenue,
       CAST(CASE WHEN completed_orders = 0 THEN 0 WHEN last_day - last_order_date <= 30 THEN 3
                 WHEN last_day - last_order_date <= 90 THEN 2 ELSE 1 END AS INTEGER) AS recency_score,
       CAST(CASE WHEN completed_orders = 0 THEN 0 WHEN completed_orders >= 5 THEN 3
                 WHEN completed_orders >= 2 THEN 2 ELSE 1 END AS INTEGER) AS frequency_score,
       CAST(CASE WHEN completed_orders = 0 THEN 0 WHEN lifetime_revenue >= 1000 THEN 3
                 WHEN lifetime_revenue >= 100 THEN 2 ELSE 1 END AS INTEGER) AS monetary_score
FROM dim_customers CROSS JOIN (SELECT max(order_date) AS last_day FROM order_line_items) AS window_end
