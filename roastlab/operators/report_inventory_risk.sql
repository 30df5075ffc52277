-- Inventory risk card, most urgent first.
SELECT product_name, category, available_stock, reorder_point, units_sold_30d, estimated_days_of_cover, inventory_risk_status
FROM inventory_risk
ORDER BY CASE inventory_risk_status WHEN 'reorder_now' THEN 1 WHEN 'watchlist' THEN 2 ELSE 3 END,
         estimated_days_of_cover ASC NULLS LAST, product_id
