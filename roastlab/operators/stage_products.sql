-- Typed, normalised catalogue: one row per raw row.
SELECT
    product_id, sku, product_name,
    lower(category) AS category,
    origin_country, roast_level,
    CAST(list_price AS DECIMAL(14,2)) AS list_price,
    CAST(cogs AS DECIMAL(14,2)) AS cogs
FROM shop_products
