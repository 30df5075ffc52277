-- Status and row count of each model after a build: a model is built when every
-- model it reads was built and passed all of its declared checks.
WITH failed AS (
    SELECT DISTINCT model FROM quality_report WHERE failures > 0
),
f0 AS (SELECT TRUE AS b_stage_customers ),
f1 AS (SELECT *, TRUE AS b_stage_products FROM f0),
f2 AS (SELECT *, TRUE AS b_stage_orders FROM f1),
f3 AS (SELECT *, TRUE AS b_stage_order_items FROM f2),
f4 AS (SELECT *, TRUE AS b_stage_inventory_snapshots FROM f3),
f5 AS (SELECT *, TRUE AS b_stage_marketing_spend FROM f4),
f6 AS (SELECT *, TRUE AS b_stage_web_events FROM f5),
f7 AS (SELECT *, b_stage_order_items AND 'stage_order_items' NOT IN (SELECT model FROM failed) AND b_stage_orders AND 'stage_orders' NOT IN (SELECT model FROM failed) AND b_stage_products AND 'stage_products' NOT IN (SELECT model FROM failed) AS b_order_line_items FROM f6),
f8 AS (SELECT *, b_order_line_items AND 'order_line_items' NOT IN (SELECT model FROM failed) AND b_stage_orders AND 'stage_orders' NOT IN (SELECT model FROM failed) AS b_order_totals FROM f7),
f9 AS (SELECT *, b_order_totals AND 'order_totals' NOT IN (SELECT model FROM failed) AS b_customer_order_sequence FROM f8),
f10 AS (SELECT *, b_order_totals AND 'order_totals' NOT IN (SELECT model FROM failed) AND b_stage_customers AND 'stage_customers' NOT IN (SELECT model FROM failed) AS b_fct_orders FROM f9),
f11 AS (SELECT *, b_stage_customers AND 'stage_customers' NOT IN (SELECT model FROM failed) AND b_fct_orders AND 'fct_orders' NOT IN (SELECT model FROM failed) AS b_dim_customers FROM f10),
f12 AS (SELECT *, b_stage_products AND 'stage_products' NOT IN (SELECT model FROM failed) AS b_dim_products FROM f11),
f13 AS (SELECT *, b_fct_orders AND 'fct_orders' NOT IN (SELECT model FROM failed) AND b_stage_web_events AND 'stage_web_events' NOT IN (SELECT model FROM failed) AS b_daily_kpis FROM f12),
f14 AS (SELECT *, b_order_line_items AND 'order_line_items' NOT IN (SELECT model FROM failed) AND b_stage_web_events AND 'stage_web_events' NOT IN (SELECT model FROM failed) AS b_product_performance FROM f13),
f15 AS (SELECT *, b_customer_order_sequence AND 'customer_order_sequence' NOT IN (SELECT model FROM failed) AS b_customer_cohorts FROM f14),
f16 AS (SELECT *, b_stage_inventory_snapshots AND 'stage_inventory_snapshots' NOT IN (SELECT model FROM failed) AND b_order_line_items AND 'order_line_items' NOT IN (SELECT model FROM failed) AND b_stage_products AND 'stage_products' NOT IN (SELECT model FROM failed) AS b_inventory_risk FROM f15),
f17 AS (SELECT *, b_stage_marketing_spend AND 'stage_marketing_spend' NOT IN (SELECT model FROM failed) AND b_fct_orders AND 'fct_orders' NOT IN (SELECT model FROM failed) AS b_marketing_roi FROM f16)
SELECT 'staging' AS layer, 'stage_customers' AS model,
       CASE WHEN b_stage_customers THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_customers THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_customers) END AS rows
FROM f17
UNION ALL
SELECT 'staging' AS layer, 'stage_products' AS model,
       CASE WHEN b_stage_products THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_products THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_products) END AS rows
FROM f17
UNION ALL
SELECT 'staging' AS layer, 'stage_orders' AS model,
       CASE WHEN b_stage_orders THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_orders THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_orders) END AS rows
FROM f17
UNION ALL
SELECT 'staging' AS layer, 'stage_order_items' AS model,
       CASE WHEN b_stage_order_items THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_order_items THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_order_items) END AS rows
FROM f17
UNION ALL
SELECT 'staging' AS layer, 'stage_inventory_snapshots' AS model,
       CASE WHEN b_stage_inventory_snapshots THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_inventory_snapshots THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_inventory_snapshots) END AS rows
FROM f17
UNION ALL
SELECT 'staging' AS layer, 'stage_marketing_spend' AS model,
       CASE WHEN b_stage_marketing_spend THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_marketing_spend THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_marketing_spend) END AS rows
FROM f17
UNION ALL
SELECT 'staging' AS layer, 'stage_web_events' AS model,
       CASE WHEN b_stage_web_events THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_stage_web_events THEN (SELECT CAST(count(*) AS BIGINT) FROM stage_web_events) END AS rows
FROM f17
UNION ALL
SELECT 'intermediate' AS layer, 'order_line_items' AS model,
       CASE WHEN b_order_line_items THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_order_line_items THEN (SELECT CAST(count(*) AS BIGINT) FROM order_line_items) END AS rows
FROM f17
UNION ALL
SELECT 'intermediate' AS layer, 'order_totals' AS model,
       CASE WHEN b_order_totals THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_order_totals THEN (SELECT CAST(count(*) AS BIGINT) FROM order_totals) END AS rows
FROM f17
UNION ALL
SELECT 'intermediate' AS layer, 'customer_order_sequence' AS model,
       CASE WHEN b_customer_order_sequence THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_customer_order_sequence THEN (SELECT CAST(count(*) AS BIGINT) FROM customer_order_sequence) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'fct_orders' AS model,
       CASE WHEN b_fct_orders THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_fct_orders THEN (SELECT CAST(count(*) AS BIGINT) FROM fct_orders) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'dim_customers' AS model,
       CASE WHEN b_dim_customers THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_dim_customers THEN (SELECT CAST(count(*) AS BIGINT) FROM dim_customers) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'dim_products' AS model,
       CASE WHEN b_dim_products THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_dim_products THEN (SELECT CAST(count(*) AS BIGINT) FROM dim_products) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'daily_kpis' AS model,
       CASE WHEN b_daily_kpis THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_daily_kpis THEN (SELECT CAST(count(*) AS BIGINT) FROM daily_kpis) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'product_performance' AS model,
       CASE WHEN b_product_performance THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_product_performance THEN (SELECT CAST(count(*) AS BIGINT) FROM product_performance) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'customer_cohorts' AS model,
       CASE WHEN b_customer_cohorts THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_customer_cohorts THEN (SELECT CAST(count(*) AS BIGINT) FROM customer_cohorts) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'inventory_risk' AS model,
       CASE WHEN b_inventory_risk THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_inventory_risk THEN (SELECT CAST(count(*) AS BIGINT) FROM inventory_risk) END AS rows
FROM f17
UNION ALL
SELECT 'marts' AS layer, 'marketing_roi' AS model,
       CASE WHEN b_marketing_roi THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN b_marketing_roi THEN (SELECT CAST(count(*) AS BIGINT) FROM marketing_roi) END AS rows
FROM f17
