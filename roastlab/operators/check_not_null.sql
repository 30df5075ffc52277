-- NULL counts of the 22 declared not-null columns.
SELECT 'stage_customers' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM stage_customers
UNION ALL
SELECT 'stage_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM stage_products
UNION ALL
SELECT 'stage_orders' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM stage_orders
UNION ALL
SELECT 'stage_order_items' AS model, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_rows FROM stage_order_items
UNION ALL
SELECT 'stage_inventory_snapshots' AS model, 'snapshot_id' AS column_name, CAST(count(*) FILTER (WHERE snapshot_id IS NULL) AS BIGINT) AS null_rows FROM stage_inventory_snapshots
UNION ALL
SELECT 'stage_marketing_spend' AS model, 'spend_id' AS column_name, CAST(count(*) FILTER (WHERE spend_id IS NULL) AS BIGINT) AS null_rows FROM stage_marketing_spend
UNION ALL
SELECT 'stage_web_events' AS model, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_rows FROM stage_web_events
UNION ALL
SELECT 'fct_orders' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM fct_orders
UNION ALL
SELECT 'dim_customers' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM dim_products
UNION ALL
SELECT 'daily_kpis' AS model, 'metric_date' AS column_name, CAST(count(*) FILTER (WHERE metric_date IS NULL) AS BIGINT) AS null_rows FROM daily_kpis
UNION ALL
SELECT 'product_performance' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM product_performance
UNION ALL
SELECT 'inventory_risk' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM inventory_risk
UNION ALL
SELECT 'stage_orders' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM stage_orders
UNION ALL
SELECT 'stage_order_items' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM stage_order_items
UNION ALL
SELECT 'stage_order_items' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM stage_order_items
UNION ALL
SELECT 'stage_inventory_snapshots' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM stage_inventory_snapshots
UNION ALL
SELECT 'fct_orders' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'net_revenue' AS column_name, CAST(count(*) FILTER (WHERE net_revenue IS NULL) AS BIGINT) AS null_rows FROM fct_orders
UNION ALL
SELECT 'customer_cohorts' AS model, 'cohort_month' AS column_name, CAST(count(*) FILTER (WHERE cohort_month IS NULL) AS BIGINT) AS null_rows FROM customer_cohorts
UNION ALL
SELECT 'customer_cohorts' AS model, 'months_since_first_purchase' AS column_name, CAST(count(*) FILTER (WHERE months_since_first_purchase IS NULL) AS BIGINT) AS null_rows FROM customer_cohorts
UNION ALL
SELECT 'marketing_roi' AS model, 'spend_date' AS column_name, CAST(count(*) FILTER (WHERE spend_date IS NULL) AS BIGINT) AS null_rows FROM marketing_roi
