-- Priced and costed order lines of every status, over de-duplicated inputs.
SELECT
    l.order_item_id, l.order_id, o.customer_id, o.order_ts, o.order_date, o.status,
    l.product_id, p.sku, p.product_name, p.category, p.origin_country, p.roast_level,
    l.quantity, l.unit_price, l.item_discount, p.cogs,
    CAST(l.quantity * l.unit_price AS DECIMAL(14,2)) AS gross_item_amount,
    CAST(greatest(CAST(l.quantity * l.unit_price AS DECIMAL(14,2)) - l.item_discount, 0) AS DECIMAL(14,2)) AS net_item_amount,
    CAST(l.quantity * p.cogs AS DECIMAL(14,2)) AS item_cogs,
    CAST(CAST(greatest(CAST(l.quantity * l.unit_price AS DECIMAL(14,2)) - l.item_discount, 0) AS DECIMAL(14,2))
         - CAST(l.quantity * p.cogs AS DECIMAL(14,2)) AS DECIMAL(14,2)) AS item_margin
FROM (SELECT DISTINCT * FROM stage_order_items) l
JOIN (SELECT DISTINCT * FROM stage_orders) o ON l.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM stage_products) p ON l.product_id = p.product_id
