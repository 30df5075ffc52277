-- Daily sales, funnel sessions and conversion for every date with an order or an event.
SELECT
    metric_date, completed_orders, purchasing_customers, gmv, net_revenue, gross_margin, units_sold,
    failed_orders, sessions, product_view_sessions, add_to_cart_sessions, purchase_sessions,
    CASE WHEN completed_orders > 0 THEN CAST(CAST((CASE WHEN net_revenue < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) * 100 + CAST(completed_orders * 100 AS HUGEINT)) // (2 * CAST(completed_orders * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) ELSE CAST(0 AS DECIMAL(14,2)) END AS average_order_value,
    CASE WHEN sessions > 0 THEN CAST(CAST((CASE WHEN completed_orders < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(completed_orders * 100 AS HUGEINT)) * 10000 + CAST(sessions * 100 AS HUGEINT)) // (2 * CAST(sessions * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS session_conversion_rate,
    CASE WHEN net_revenue > 0 THEN CAST(CAST((CASE WHEN gross_margin < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(gross_margin * 100 AS HUGEINT)) * 10000 + CAST(net_revenue * 100 AS HUGEINT)) // (2 * CAST(net_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS gross_margin_rate
FROM (
    SELECT
        coalesce(o.d, w.d) AS metric_date,
        CAST(coalesce(o.completed_orders, 0) AS BIGINT) AS completed_orders,
        CAST(coalesce(o.purchasing_customers, 0) AS BIGINT) AS purchasing_customers,
        CAST(coalesce(o.gmv, 0) AS DECIMAL(14,2)) AS gmv,
        CAST(coalesce(o.net_revenue, 0) AS DECIMAL(14,2)) AS net_revenue,
        CAST(coalesce(o.gross_margin, 0) AS DECIMAL(14,2)) AS gross_margin,
        CAST(coalesce(o.units_sold, 0) AS BIGINT) AS units_sold,
        CAST(coalesce(o.failed_orders, 0) AS BIGINT) AS failed_orders,
        CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions,
        CAST(coalesce(w.product_view_sessions, 0) AS BIGINT) AS product_view_sessions,
        CAST(coalesce(w.add_to_cart_sessions, 0) AS BIGINT) AS add_to_cart_sessions,
        CAST(coalesce(w.purchase_sessions, 0) AS BIGINT) AS purchase_sessions
    FROM (
        SELECT order_date AS d,
               count(*) FILTER (WHERE status = 'completed') AS completed_orders,
               count(DISTINCT customer_id) FILTER (WHERE status = 'completed') AS purchasing_customers,
               sum(gross_revenue) FILTER (WHERE status = 'completed') AS gmv,
               sum(net_revenue) FILTER (WHERE status = 'completed') AS net_revenue,
               sum(gross_margin) FILTER (WHERE status = 'completed') AS gross_margin,
               sum(total_items) FILTER (WHERE status = 'completed') AS units_sold,
               count(*) FILTER (WHERE status IN ('cancelled', 'refunded')) AS failed_orders
        FROM fct_orders GROUP BY order_date
    ) o
    FULL OUTER JOIN (
        SELECT event_date AS d,
               count(DISTINCT session_id) AS sessions,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS product_view_sessions,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_sessions,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_sessions
        FROM stage_web_events GROUP BY event_date
    ) w ON o.d = w.d
)
