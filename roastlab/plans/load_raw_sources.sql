-- Rows stored per raw table by a full load: every source row, repeats included.
SELECT 'shop_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM shop_customers
UNION ALL SELECT 'shop_products', CAST(count(*) AS BIGINT) FROM shop_products
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_lines', CAST(count(*) AS BIGINT) FROM order_lines
UNION ALL SELECT 'stock_snapshots', CAST(count(*) AS BIGINT) FROM stock_snapshots
UNION ALL SELECT 'marketing_spend', CAST(count(*) AS BIGINT) FROM marketing_spend
UNION ALL SELECT 'web_events', CAST(count(*) AS BIGINT) FROM web_events
