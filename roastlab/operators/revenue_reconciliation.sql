-- Completed-revenue sums across marts.
SELECT
    (SELECT CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM fct_orders WHERE status = 'completed') AS fct_orders_net,
    (SELECT CAST(sum(lifetime_revenue) AS DECIMAL(18,2)) FROM dim_customers) AS dim_customers_net,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM daily_kpis) AS daily_kpis_net,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM customer_cohorts) AS cohorts_net,
    (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) FROM order_totals
      WHERE status = 'completed' AND customer_id NOT IN (SELECT customer_id FROM stage_customers)) AS orphan_customer_net,
    (SELECT CAST(sum(gmv) AS DECIMAL(18,2)) FROM daily_kpis) AS daily_kpis_gmv,
    (SELECT CAST(sum(gross_revenue) AS DECIMAL(18,2)) FROM product_performance) AS product_gross,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM product_performance) AS product_net
