-- Monthly completed sales per order province and city.
SELECT order_month, trim(province) AS province, trim(city) AS city,
       CAST(count(*) AS BIGINT) AS completed_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS purchasing_customers,
       CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
       CAST(sum(gross_margin) AS DECIMAL(18,2)) AS gross_margin
FROM fct_orders
WHERE status = 'completed'
GROUP BY order_month, trim(province), trim(city)
