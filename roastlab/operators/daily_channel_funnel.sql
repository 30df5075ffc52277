-- Daily funnel sessions per event channel.
SELECT
    event_date, channel,
    CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
    CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_view_sessions,
    CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_cart_sessions,
    CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout_started') AS BIGINT) AS checkout_sessions,
    CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_sessions
FROM stage_web_events
GROUP BY event_date, channel
