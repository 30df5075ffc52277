-- Daily KPIs rolled up to calendar months, ratios recomputed from monthly sums.
SELECT
    month, completed_orders, purchasing_customers, gmv, net_revenue, gross_margin, units_sold,
    failed_orders, sessions,
    CASE WHEN completed_orders > 0 THEN CAST(CAST((CASE WHEN net_revenue < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) * 100 + CAST(completed_orders * 100 AS HUGEINT)) // (2 * CAST(completed_orders * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) ELSE CAST(0 AS DECIMAL(14,2)) END AS average_order_value,
    CASE WHEN sessions > 0 THEN CAST(CAST((CASE WHEN completed_orders < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(completed_orders * 100 AS HUGEINT)) * 10000 + CAST(sessions * 100 AS HUGEINT)) // (2 * CAST(sessions * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS session_conversion_rate,
    CASE WHEN net_revenue > 0 THEN CAST(CAST((CASE WHEN gross_margin < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(gross_margin * 100 AS HUGEINT)) * 10000 + CAST(net_revenue * 100 AS HUGEINT)) // (2 * CAST(net_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS gross_margin_rate
FROM (
    SELECT k.month, k.completed_orders, CAST(coalesce(b.n, 0) AS BIGINT) AS purchasing_customers,
           k.gmv, k.net_revenue, k.gross_margin, k.units_sold, k.failed_orders, k.sessions
    FROM (
        SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month,
               CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
               CAST(sum(gmv) AS DECIMAL(18,2)) AS gmv,
               CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
               CAST(sum(gross_margin) AS DECIMAL(18,2)) AS gross_margin,
               CAST(sum(units_sold) AS BIGINT) AS units_sold,
               CAST(sum(failed_orders) AS BIGINT) AS failed_orders,
               CAST(sum(sessions) AS BIGINT) AS sessions
        FROM daily_kpis GROUP BY 1
    ) k
    LEFT JOIN (
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT customer_id) AS n
        FROM fct_orders WHERE status = 'completed' GROUP BY 1
    ) b ON k.month = b.month
)
