-- Label values outside the 10 declared accepted lists, with row counts.
SELECT 'stage_customers' AS model, 'acquisition_channel' AS column_name, acquisition_channel AS value, CAST(count(*) AS BIGINT) AS rows
FROM stage_customers WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('direct', 'email', 'paid_search', 'paid_social', 'marketplace', 'referral') GROUP BY acquisition_channel
UNION ALL
SELECT 'stage_products' AS model, 'category' AS column_name, category AS value, CAST(count(*) AS BIGINT) AS rows
FROM stage_products WHERE category IS NOT NULL AND category NOT IN ('beans', 'brewing_gear', 'machine', 'grinder', 'accessory', 'subscription') GROUP BY category
UNION ALL
SELECT 'dim_products' AS model, 'category' AS column_name, category AS value, CAST(count(*) AS BIGINT) AS rows
FROM dim_products WHERE category IS NOT NULL AND category NOT IN ('beans', 'brewing_gear', 'machine', 'grinder', 'accessory', 'subscription') GROUP BY category
UNION ALL
SELECT 'stage_orders' AS model, 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS rows
FROM stage_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'processing', 'cancelled', 'refunded') GROUP BY status
UNION ALL
SELECT 'fct_orders' AS model, 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS rows
FROM fct_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'processing', 'cancelled', 'refunded') GROUP BY status
UNION ALL
SELECT 'stage_marketing_spend' AS model, 'channel' AS column_name, channel AS value, CAST(count(*) AS BIGINT) AS rows
FROM stage_marketing_spend WHERE channel IS NOT NULL AND channel NOT IN ('email', 'paid_search', 'paid_social', 'marketplace', 'referral') GROUP BY channel
UNION ALL
SELECT 'marketing_roi' AS model, 'channel' AS column_name, channel AS value, CAST(count(*) AS BIGINT) AS rows
FROM marketing_roi WHERE channel IS NOT NULL AND channel NOT IN ('email', 'paid_search', 'paid_social', 'marketplace', 'referral') GROUP BY channel
UNION ALL
SELECT 'stage_web_events' AS model, 'event_type' AS column_name, event_type AS value, CAST(count(*) AS BIGINT) AS rows
FROM stage_web_events WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'checkout_started', 'purchase') GROUP BY event_type
UNION ALL
SELECT 'dim_customers' AS model, 'customer_segment' AS column_name, customer_segment AS value, CAST(count(*) AS BIGINT) AS rows
FROM dim_customers WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('prospect', 'new_buyer', 'repeat', 'loyalist') GROUP BY customer_segment
UNION ALL
SELECT 'inventory_risk' AS model, 'inventory_risk_status' AS column_name, inventory_risk_status AS value, CAST(count(*) AS BIGINT) AS rows
FROM inventory_risk WHERE inventory_risk_status IS NOT NULL AND inventory_risk_status NOT IN ('healthy', 'watchlist', 'reorder_now') GROUP BY inventory_risk_status
