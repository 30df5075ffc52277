-- Expected storefront events of each order with a known customer.
WITH first_line AS (
    SELECT order_id, product_id FROM (
        SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn
        FROM order_line_items
    ) WHERE rn = 1
),
base AS (
    SELECT f.order_id, f.customer_id, f.acquisition_channel AS channel, f.order_ts, f.status, l.product_id
    FROM fct_orders f JOIN first_line l ON f.order_id = l.order_id
)
SELECT 'S_' || order_id AS session_id, 'page_view' AS event_type, order_ts - INTERVAL 18 MINUTE AS event_ts,
       customer_id, channel, CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS VARCHAR) AS order_id FROM base
UNION ALL
SELECT 'S_' || order_id, 'product_view', order_ts - INTERVAL 14 MINUTE, customer_id, channel, product_id, NULL FROM base
UNION ALL
SELECT 'S_' || order_id, 'add_to_cart', order_ts - INTERVAL 9 MINUTE, customer_id, channel, product_id, NULL FROM base
UNION ALL
SELECT 'S_' || order_id, 'checkout_started', order_ts - INTERVAL 4 MINUTE, customer_id, channel, product_id, NULL FROM base
UNION ALL
SELECT 'S_' || order_id, 'purchase', order_ts, customer_id, channel, product_id, order_id FROM base WHERE status = 'completed'
