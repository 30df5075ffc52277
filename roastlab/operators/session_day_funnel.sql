-- Funnel steps reached per (event date, session), and distinct events.
SELECT
    event_date, session_id,
    coalesce(bool_or(event_type = 'page_view'), false) AS has_page_view,
    coalesce(bool_or(event_type = 'product_view'), false) AS has_product_view,
    coalesce(bool_or(event_type = 'add_to_cart'), false) AS has_add_to_cart,
    coalesce(bool_or(event_type = 'checkout_started'), false) AS has_checkout_started,
    coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase,
    CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM stage_web_events
WHERE session_id IS NOT NULL
GROUP BY event_date, session_id
