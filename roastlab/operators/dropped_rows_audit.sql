-- Rows lost through the models' inner joins, by reason.
WITH lines AS (SELECT DISTINCT * FROM stage_order_items),
     heads AS (SELECT DISTINCT * FROM stage_orders)
SELECT 'line_unknown_order' AS reason,
       CAST((SELECT count(*) FROM lines WHERE order_id NOT IN (SELECT order_id FROM heads WHERE order_id IS NOT NULL)) AS BIGINT) AS rows
UNION ALL
SELECT 'line_unknown_product',
       CAST((SELECT count(*) FROM lines WHERE order_id IN (SELECT order_id FROM heads)
              AND product_id NOT IN (SELECT product_id FROM stage_products WHERE product_id IS NOT NULL)) AS BIGINT)
UNION ALL
SELECT 'order_without_lines',
       CAST((SELECT count(*) FROM heads WHERE order_id NOT IN (SELECT order_id FROM order_totals)) AS BIGINT)
UNION ALL
SELECT 'order_unknown_customer',
       CAST((SELECT count(*) FROM order_totals WHERE customer_id NOT IN (SELECT customer_id FROM stage_customers WHERE customer_id IS NOT NULL)) AS BIGINT)
UNION ALL
SELECT 'snapshot_unknown_product',
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stage_inventory_snapshots)
              WHERE product_id NOT IN (SELECT product_id FROM stage_products WHERE product_id IS NOT NULL)) AS BIGINT)
UNION ALL
SELECT 'event_null_session',
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stage_web_events) WHERE session_id IS NULL) AS BIGINT)
