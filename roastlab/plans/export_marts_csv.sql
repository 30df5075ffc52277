-- Data lines written per mart: every mart row once.
SELECT 'fct_orders' AS mart, CAST(count(*) AS BIGINT) AS rows FROM fct_orders
UNION ALL SELECT 'dim_customers', CAST(count(*) AS BIGINT) FROM dim_customers
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM dim_products
UNION ALL SELECT 'daily_kpis', CAST(count(*) AS BIGINT) FROM daily_kpis
UNION ALL SELECT 'product_performance', CAST(count(*) AS BIGINT) FROM product_performance
UNION ALL SELECT 'customer_cohorts', CAST(count(*) AS BIGINT) FROM customer_cohorts
UNION ALL SELECT 'inventory_risk', CAST(count(*) AS BIGINT) FROM inventory_risk
UNION ALL SELECT 'marketing_roi', CAST(count(*) AS BIGINT) FROM marketing_roi
