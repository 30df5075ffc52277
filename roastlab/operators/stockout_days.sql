-- Per product and month: snapshot days and days with available stock at or below the reorder point.
SELECT product_id, month, snapshot_days, short_days,
       CASE WHEN snapshot_days > 0 THEN CAST(CAST((CASE WHEN short_days < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(short_days * 100 AS HUGEINT)) * 10000 + CAST(snapshot_days * 100 AS HUGEINT)) // (2 * CAST(snapshot_days * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS short_day_share
FROM (
    SELECT product_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
           CAST(count(*) AS BIGINT) AS snapshot_days,
           CAST(count(*) FILTER (WHERE short) AS BIGINT) AS short_days
    FROM (
        SELECT product_id, snapshot_date,
               bool_or(greatest(stock_on_hand - stock_reserved, 0) <= reorder_point) AS short
        FROM (SELECT DISTINCT * FROM stage_inventory_snapshots)
        GROUP BY product_id, snapshot_date
    )
    GROUP BY 1, 2
)
