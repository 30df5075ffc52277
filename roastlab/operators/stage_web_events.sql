-- Typed, normalised click stream: one row per raw row; empty ids become NULL.
SELECT
    event_id,
    CAST(event_ts AS TIMESTAMP) AS event_ts,
    CAST(CAST(event_ts AS TIMESTAMP) AS DATE) AS event_date,
    nullif(customer_id, '') AS customer_id,
    session_id,
    lower(event_type) AS event_type,
    lower(channel) AS channel,
    nullif(product_id, '') AS product_id,
    nullif(order_id, '') AS order_id
FROM web_events
