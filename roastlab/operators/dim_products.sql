-- Catalogue with unit margin and unit margin rate.
SELECT
    product_id, sku, product_name, category, origin_country, roast_level, list_price, cogs,
    CAST(list_price - cogs AS DECIMAL(14,2)) AS unit_margin,
    CASE WHEN list_price > 0 THEN CAST(CAST((CASE WHEN CAST(list_price - cogs AS DECIMAL(14,2)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(list_price - cogs AS DECIMAL(14,2)) * 100 AS HUGEINT)) * 10000 + CAST(list_price * 100 AS HUGEINT)) // (2 * CAST(list_price * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS unit_margin_rate
FROM (SELECT DISTINCT * FROM stage_products)
