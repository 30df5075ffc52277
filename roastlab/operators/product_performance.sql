-- Per ordered product: completed sales before vouchers, product-view sessions, view-to-order rate.
SELECT
    s.product_id, s.sku, s.product_name, s.category, s.origin_country, s.roast_level,
    CAST(coalesce(s.completed_orders, 0) AS BIGINT) AS completed_orders,
    CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
    CAST(coalesce(s.gross_revenue, 0) AS DECIMAL(14,2)) AS gross_revenue,
    CAST(coalesce(s.net_revenue, 0) AS DECIMAL(14,2)) AS net_revenue,
    CAST(coalesce(s.gross_margin, 0) AS DECIMAL(14,2)) AS gross_margin,
    CAST(coalesce(v.n, 0) AS BIGINT) AS product_view_sessions,
    CASE WHEN coalesce(v.n, 0) > 0 THEN CAST(CAST((CASE WHEN coalesce(s.completed_orders, 0) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(coalesce(s.completed_orders, 0) * 100 AS HUGEINT)) * 10000 + CAST(coalesce(v.n, 0) * 100 AS HUGEINT)) // (2 * CAST(coalesce(v.n, 0) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS product_view_to_order_rate
FROM (
    SELECT product_id, sku, product_name, category, origin_country, roast_level,
           count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed_orders,
           sum(quantity) FILTER (WHERE status = 'completed') AS units_sold,
           sum(gross_item_amount) FILTER (WHERE status = 'completed') AS gross_revenue,
           sum(net_item_amount) FILTER (WHERE status = 'completed') AS net_revenue,
           sum(item_margin) FILTER (WHERE status = 'completed') AS gross_margin
    FROM order_line_items
    GROUP BY product_id, sku, product_name, category, origin_country, roast_level
) s
LEFT JOIN (
    SELECT product_id, count(DISTINCT session_id) AS n
    FROM stage_web_events
    WHERE event_type = 'product_view' AND product_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY product_id
) v ON s.product_id = v.product_id
