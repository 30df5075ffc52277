-- Customers signed up on or before each day of the order period.
SELECT CAST(d.day AS DATE) AS day,
       CAST((SELECT count(DISTINCT customer_id) FROM stage_customers c WHERE c.created_date <= CAST(d.day AS DATE)) AS BIGINT)
           AS customers
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM stage_orders) d
