-- Every catalogued product x each day of the snapshot window, with a has-snapshot flag.
SELECT p.product_id, CAST(d.day AS DATE) AS day,
       EXISTS (SELECT 1 FROM stage_inventory_snapshots s
               WHERE s.product_id = p.product_id AND s.snapshot_date = CAST(d.day AS DATE)) AS has_snapshot
FROM (SELECT DISTINCT product_id FROM stage_products) p,
     (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS day
      FROM stage_inventory_snapshots) d
