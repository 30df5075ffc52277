-- Typed order lines: one row per raw row.
SELECT
    order_item_id, order_id, product_id,
    CAST(quantity AS INTEGER) AS quantity,
    CAST(unit_price AS DECIMAL(14,2)) AS unit_price,
    CAST(item_discount AS DECIMAL(14,2)) AS item_discount
FROM order_lines
