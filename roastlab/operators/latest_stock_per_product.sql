-- Newest snapshot per product (greatest date, then greatest snapshot id) with available stock.
SELECT product_id, snapshot_id, snapshot_date, stock_on_hand, stock_reserved,
       CAST(greatest(stock_on_hand - stock_reserved, 0) AS INTEGER) AS available_stock,
       reorder_point
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM stage_inventory_snapshots)
)
WHERE rn = 1
