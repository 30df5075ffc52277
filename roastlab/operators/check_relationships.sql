-- Child values matching no parent, for the 5 declared references.
SELECT 'stage_orders' AS model, 'customer_id' AS column_name, customer_id AS orphan_value, CAST(count(*) AS BIGINT) AS rows
FROM stage_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stage_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'stage_order_items' AS model, 'order_id' AS column_name, order_id AS orphan_value, CAST(count(*) AS BIGINT) AS rows
FROM stage_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stage_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'stage_order_items' AS model, 'product_id' AS column_name, product_id AS orphan_value, CAST(count(*) AS BIGINT) AS rows
FROM stage_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stage_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'stage_inventory_snapshots' AS model, 'product_id' AS column_name, product_id AS orphan_value, CAST(count(*) AS BIGINT) AS rows
FROM stage_inventory_snapshots WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stage_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'fct_orders' AS model, 'customer_id' AS column_name, customer_id AS orphan_value, CAST(count(*) AS BIGINT) AS rows
FROM fct_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
