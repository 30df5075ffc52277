-- Customers with completed-order count, lifetime net revenue, purchase dates and segment.
SELECT
    c.customer_id, c.created_at, c.created_date, c.province, c.city, c.acquisition_channel, c.coffee_persona,
    CAST(coalesce(s.n, 0) AS BIGINT) AS completed_orders,
    CAST(coalesce(s.revenue, 0) AS DECIMAL(14,2)) AS lifetime_revenue,
    s.first_order_date, s.last_order_date,
    CASE WHEN coalesce(s.n, 0) = 0 THEN 'prospect'
         WHEN s.n = 1 THEN 'new_buyer'
         WHEN s.n BETWEEN 2 AND 4 THEN 'repeat'
         ELSE 'loyalist' END AS customer_segment
FROM (SELECT DISTINCT * FROM stage_customers) c
LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum(net_revenue) AS revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fct_orders WHERE status = 'completed' GROUP BY customer_id
) s ON c.customer_id = s.customer_id
