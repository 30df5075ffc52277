-- Failure count and pass flag of each of the 54 declared checks.
SELECT model, check_name, column_name, failures, failures = 0 AS passed
FROM (
    SELECT model, 'not_null' AS check_name, column_name, null_rows AS failures FROM check_not_null
    UNION ALL
    SELECT d.model, 'unique', d.column_name, CAST(coalesce(f.n, 0) AS BIGINT)
    FROM (VALUES ('stage_customers', 'customer_id'), ('stage_products', 'product_id'), ('stage_orders', 'order_id'), ('stage_order_items', 'order_item_id'), ('stage_inventory_snapshots', 'snapshot_id'), ('stage_marketing_spend', 'spend_id'), ('stage_web_events', 'event_id'), ('fct_orders', 'order_id'), ('dim_customers', 'customer_id'), ('dim_products', 'product_id'), ('daily_kpis', 'metric_date'), ('product_performance', 'product_id'), ('inventory_risk', 'product_id')) d(model, column_name)
    LEFT JOIN (SELECT model, column_name, count(*) AS n FROM check_unique GROUP BY 1, 2) f
      ON d.model = f.model AND d.column_name = f.column_name
    UNION ALL
    SELECT d.model, 'accepted_values', d.column_name, CAST(coalesce(f.n, 0) AS BIGINT)
    FROM (VALUES ('stage_customers', 'acquisition_channel'), ('stage_products', 'category'), ('dim_products', 'category'), ('stage_orders', 'status'), ('fct_orders', 'status'), ('stage_marketing_spend', 'channel'), ('marketing_roi', 'channel'), ('stage_web_events', 'event_type'), ('dim_customers', 'customer_segment'), ('inventory_risk', 'inventory_risk_status')) d(model, column_name)
    LEFT JOIN (SELECT model, column_name, count(*) AS n FROM check_accepted_values GROUP BY 1, 2) f
      ON d.model = f.model AND d.column_name = f.column_name
    UNION ALL
    SELECT d.model, 'relationships', d.column_name, CAST(coalesce(f.n, 0) AS BIGINT)
    FROM (VALUES ('stage_orders', 'customer_id'), ('stage_order_items', 'order_id'), ('stage_order_items', 'product_id'), ('stage_inventory_snapshots', 'product_id'), ('fct_orders', 'customer_id')) d(model, column_name)
    LEFT JOIN (SELECT model, column_name, count(*) AS n FROM check_relationships GROUP BY 1, 2) f
      ON d.model = f.model AND d.column_name = f.column_name
    UNION ALL
    SELECT 'fct_orders', 'check_order_revenue', CAST(NULL AS VARCHAR), CAST((SELECT count(*) FROM check_order_revenue) AS BIGINT)
    UNION ALL
    SELECT 'daily_kpis', 'check_daily_kpis', CAST(NULL AS VARCHAR), CAST((SELECT count(*) FROM check_daily_kpis) AS BIGINT)
    UNION ALL
    SELECT 'inventory_risk', 'check_inventory', CAST(NULL AS VARCHAR), CAST((SELECT count(*) FROM check_inventory) AS BIGINT)
    UNION ALL
    SELECT 'marketing_roi', 'check_marketing_roi', CAST(NULL AS VARCHAR), CAST((SELECT count(*) FROM check_marketing_roi) AS BIGINT)
)
