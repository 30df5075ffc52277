-- Typed stock snapshots: one row per raw row.
SELECT
    snapshot_id,
    CAST(snapshot_date AS DATE) AS snapshot_date,
    product_id,
    CAST(stock_on_hand AS INTEGER) AS stock_on_hand,
    CAST(stock_reserved AS INTEGER) AS stock_reserved,
    CAST(reorder_point AS INTEGER) AS reorder_point
FROM stock_snapshots
