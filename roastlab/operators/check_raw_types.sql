-- Raw text values outside the form their staging conversion requires, with row counts.
SELECT 'shop_customers' AS table_name, 'created_at' AS column_name, created_at AS value, CAST(count(*) AS BIGINT) AS rows
FROM shop_customers WHERE created_at IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_CAST(regexp_replace(created_at, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL), false) GROUP BY created_at
UNION ALL
SELECT 'shop_products' AS table_name, 'list_price' AS column_name, list_price AS value, CAST(count(*) AS BIGINT) AS rows
FROM shop_products WHERE list_price IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(list_price, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY list_price
UNION ALL
SELECT 'shop_products' AS table_name, 'cogs' AS column_name, cogs AS value, CAST(count(*) AS BIGINT) AS rows
FROM shop_products WHERE cogs IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(cogs, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(cogs, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY cogs
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_ts' AS column_name, order_ts AS value, CAST(count(*) AS BIGINT) AS rows
FROM shop_orders WHERE order_ts IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(order_ts, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_CAST(regexp_replace(order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL), false) GROUP BY order_ts
UNION ALL
SELECT 'shop_orders' AS table_name, 'voucher_amount' AS column_name, voucher_amount AS value, CAST(count(*) AS BIGINT) AS rows
FROM shop_orders WHERE voucher_amount IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(voucher_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(voucher_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY voucher_amount
UNION ALL
SELECT 'shop_orders' AS table_name, 'shipping_fee' AS column_name, shipping_fee AS value, CAST(count(*) AS BIGINT) AS rows
FROM shop_orders WHERE shipping_fee IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(shipping_fee, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(shipping_fee, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY shipping_fee
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, quantity AS value, CAST(count(*) AS BIGINT) AS rows
FROM order_lines WHERE quantity IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) GROUP BY quantity
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, unit_price AS value, CAST(count(*) AS BIGINT) AS rows
FROM order_lines WHERE unit_price IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY unit_price
UNION ALL
SELECT 'order_lines' AS table_name, 'item_discount' AS column_name, item_discount AS value, CAST(count(*) AS BIGINT) AS rows
FROM order_lines WHERE item_discount IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(item_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(item_discount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY item_discount
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'snapshot_date' AS column_name, snapshot_date AS value, CAST(count(*) AS BIGINT) AS rows
FROM stock_snapshots WHERE snapshot_date IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(snapshot_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(snapshot_date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL), false) GROUP BY snapshot_date
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'stock_on_hand' AS column_name, stock_on_hand AS value, CAST(count(*) AS BIGINT) AS rows
FROM stock_snapshots WHERE stock_on_hand IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(stock_on_hand, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(stock_on_hand, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) GROUP BY stock_on_hand
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'stock_reserved' AS column_name, stock_reserved AS value, CAST(count(*) AS BIGINT) AS rows
FROM stock_snapshots WHERE stock_reserved IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(stock_reserved, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(stock_reserved, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) GROUP BY stock_reserved
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'reorder_point' AS column_name, reorder_point AS value, CAST(count(*) AS BIGINT) AS rows
FROM stock_snapshots WHERE reorder_point IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(reorder_point, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(reorder_point, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) GROUP BY reorder_point
UNION ALL
SELECT 'marketing_spend' AS table_name, 'spend_date' AS column_name, spend_date AS value, CAST(count(*) AS BIGINT) AS rows
FROM marketing_spend WHERE spend_date IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(spend_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(spend_date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL), false) GROUP BY spend_date
UNION ALL
SELECT 'marketing_spend' AS table_name, 'spend_amount' AS column_name, spend_amount AS value, CAST(count(*) AS BIGINT) AS rows
FROM marketing_spend WHERE spend_amount IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(spend_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(spend_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) IS NOT NULL), false) GROUP BY spend_amount
UNION ALL
SELECT 'marketing_spend' AS table_name, 'impressions' AS column_name, impressions AS value, CAST(count(*) AS BIGINT) AS rows
FROM marketing_spend WHERE impressions IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(impressions, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(impressions, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) GROUP BY impressions
UNION ALL
SELECT 'marketing_spend' AS table_name, 'clicks' AS column_name, clicks AS value, CAST(count(*) AS BIGINT) AS rows
FROM marketing_spend WHERE clicks IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(clicks, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(clicks, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) GROUP BY clicks
UNION ALL
SELECT 'web_events' AS table_name, 'event_ts' AS column_name, event_ts AS value, CAST(count(*) AS BIGINT) AS rows
FROM web_events WHERE event_ts IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(event_ts, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_CAST(regexp_replace(event_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL), false) GROUP BY event_ts
