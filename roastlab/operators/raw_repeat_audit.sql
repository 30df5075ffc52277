-- Rows, distinct rows, repeated ids and conflicting ids per raw table.
SELECT 'shop_customers' AS table_name,
       CAST((SELECT count(*) FROM shop_customers) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
UNION ALL
SELECT 'shop_products' AS table_name,
       CAST((SELECT count(*) FROM shop_products) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM shop_products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
UNION ALL
SELECT 'shop_orders' AS table_name,
       CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
UNION ALL
SELECT 'order_lines' AS table_name,
       CAST((SELECT count(*) FROM order_lines) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT order_item_id FROM order_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT order_item_id FROM (SELECT DISTINCT * FROM order_lines) WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
UNION ALL
SELECT 'stock_snapshots' AS table_name,
       CAST((SELECT count(*) FROM stock_snapshots) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshots)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT snapshot_id FROM stock_snapshots WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT snapshot_id FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
UNION ALL
SELECT 'marketing_spend' AS table_name,
       CAST((SELECT count(*) FROM marketing_spend) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_spend)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT spend_id FROM marketing_spend WHERE spend_id IS NOT NULL GROUP BY spend_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT spend_id FROM (SELECT DISTINCT * FROM marketing_spend) WHERE spend_id IS NOT NULL GROUP BY spend_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
UNION ALL
SELECT 'web_events' AS table_name,
       CAST((SELECT count(*) FROM web_events) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT event_id FROM web_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM web_events) WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2)) AS BIGINT) AS conflicting_ids
