-- Latest stock, trailing 30-day completed sales, cover and risk label per stocked catalogue product.
SELECT
    product_id, sku, product_name, category, snapshot_date, stock_on_hand, stock_reserved,
    available_stock, reorder_point, units_sold_30d,
    CASE WHEN 30 > 0 THEN CAST(CAST((CASE WHEN units_sold_30d < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(units_sold_30d * 100 AS HUGEINT)) * 100 + CAST(30 * 100 AS HUGEINT)) // (2 * CAST(30 * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS avg_daily_units_30d,
    CASE WHEN units_sold_30d > 0 THEN CAST(CAST((CASE WHEN 30 * available_stock < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(30 * available_stock * 100 AS HUGEINT)) * 100 + CAST(units_sold_30d * 100 AS HUGEINT)) // (2 * CAST(units_sold_30d * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(NULL AS DECIMAL(10,2)) END AS estimated_days_of_cover,
    CASE WHEN available_stock <= reorder_point THEN 'reorder_now'
         WHEN units_sold_30d > 0 AND 30 * available_stock < 14 * units_sold_30d THEN 'watchlist'
         ELSE 'healthy' END AS inventory_risk_status
FROM (
    SELECT k.product_id, p.sku, p.product_name, p.category, k.snapshot_date, k.stock_on_hand,
           k.stock_reserved, k.available_stock, k.reorder_point,
           CAST(coalesce(r.units, 0) AS BIGINT) AS units_sold_30d
    FROM latest_stock_per_product k
    JOIN (SELECT DISTINCT * FROM stage_products) p ON k.product_id = p.product_id
    LEFT JOIN (
        SELECT product_id, sum(quantity) AS units
        FROM order_line_items
        WHERE status = 'completed'
          AND order_date >= (SELECT max(order_date) FROM order_line_items) - INTERVAL 30 DAY
        GROUP BY product_id
    ) r ON k.product_id = r.product_id
)
