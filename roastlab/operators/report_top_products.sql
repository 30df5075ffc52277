-- The fifteen products with the highest completed net revenue.
SELECT product_name, category, units_sold, net_revenue, gross_margin, product_view_sessions, product_view_to_order_rate
FROM product_performance
ORDER BY net_revenue DESC, product_id
LIMIT 15
