-- Values of the 13 declared keys held by two or more rows.
SELECT 'stage_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'stage_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'stage_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'stage_order_items' AS model, 'order_item_id' AS column_name, CAST(order_item_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2
UNION ALL
SELECT 'stage_inventory_snapshots' AS model, 'snapshot_id' AS column_name, CAST(snapshot_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_inventory_snapshots WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) >= 2
UNION ALL
SELECT 'stage_marketing_spend' AS model, 'spend_id' AS column_name, CAST(spend_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_marketing_spend WHERE spend_id IS NOT NULL GROUP BY spend_id HAVING count(*) >= 2
UNION ALL
SELECT 'stage_web_events' AS model, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_web_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
UNION ALL
SELECT 'fct_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'dim_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'daily_kpis' AS model, 'metric_date' AS column_name, CAST(metric_date AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM daily_kpis WHERE metric_date IS NOT NULL GROUP BY metric_date HAVING count(*) >= 2
UNION ALL
SELECT 'product_performance' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM product_performance WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'inventory_risk' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM inventory_risk WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
