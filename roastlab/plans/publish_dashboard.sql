-- Rows and net revenue of each dashboard card.
SELECT 'Daily KPI Trend' AS card, 'daily_kpis' AS mart, count(*) AS rows, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18, 2)) AS net_revenue FROM report_kpi_trend
UNION ALL SELECT 'Product Performance', 'product_performance', count(*), CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18, 2)) FROM report_top_products
UNION ALL SELECT 'Customer Cohorts', 'customer_cohorts', count(*), CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18, 2)) FROM report_cohorts
UNION ALL SELECT 'Inventory Risk', 'inventory_risk', count(*), NULL FROM report_inventory_risk
UNION ALL SELECT 'Marketing ROI', 'marketing_roi', count(*), CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18, 2)) FROM report_marketing_roi
