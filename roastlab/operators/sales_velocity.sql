-- All-status units per catalogued product and a daily velocity of at least one.
SELECT p.product_id,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       CAST(greatest(1, coalesce(u.units, 0) // 180) AS BIGINT) AS daily_velocity
FROM (SELECT DISTINCT product_id FROM stage_products) p
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM order_line_items GROUP BY product_id) u
  ON p.product_id = u.product_id
