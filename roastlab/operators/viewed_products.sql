-- Product-view sessions per viewed product, with catalogue and ordered flags.
SELECT
    v.product_id,
    CAST(v.n AS BIGINT) AS product_view_sessions,
    v.product_id IN (SELECT product_id FROM stage_products) AS in_catalogue,
    v.product_id IN (SELECT product_id FROM order_line_items) AS ordered
FROM (
    SELECT product_id, count(DISTINCT session_id) AS n
    FROM stage_web_events
    WHERE event_type = 'product_view' AND product_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY product_id
) v
