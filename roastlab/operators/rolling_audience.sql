WITH ends AS (SELECT min(metric_date) AS first, max(metric_date) AS last FROM daily_kpis),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS metric_date FROM ends),
buyers AS (SELECT DISTINCT order_date AS day, customer_id FROM fct_orders WHERE status = 'completed'),
seen AS (SELECT DISTINCT event_date AS day, session_id FROM stage_web_events WHERE session_id IS NOT NULL),
bought AS (
    SELECT metric_date, count(DISTINCT customer_id) AS buyers_30d,
        count(DISTINCT CASE WHEN day > metric_date - 7 THEN customer_id END) AS buyers_7d
    FROM days JOIN buyers ON day > metric_date - 30 AND day <= metric_date GROUP BY metric_date
),
visited AS (
    SELECT metric_date, count(DISTINCT session_id) AS sessions_30d,
        count(DISTINCT CASE WHEN day > metric_date - 7 THEN session_id END) AS sessions_7d
    FROM days JOIN seen ON day > metric_date - 30 AND day <= metric_date GROUP BY metric_date
)
SELECT metric_date, coalesce(buyers_7d, 0) AS buyers_7d, coalesce(buyers_30d, 0) AS buyers_30d,
    coalesce(sessions_7d, 0) AS sessions_7d, coalesce(sessions_30d, 0) AS sessions_30d
FROM days LEFT JOIN bought USING (metric_date) LEFT JOIN visited USING (metric_date)
