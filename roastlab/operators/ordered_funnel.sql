-- Sessions reaching each funnel step at or after the previous step, per day and channel of the first page view.
WITH ev AS (
    SELECT session_id, event_type, event_ts, event_date, channel
    FROM stage_web_events WHERE session_id IS NOT NULL
),
s0 AS (
    SELECT session_id, event_ts AS t0, event_date, channel FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_ts, channel) AS rn
        FROM ev WHERE event_type = 'page_view'
    ) WHERE rn = 1
),
s1 AS (SELECT s.*, (SELECT min(e.event_ts) FROM ev e WHERE e.session_id = s.session_id
                     AND e.event_type = 'product_view' AND e.event_ts >= s.t0) AS t1 FROM s0 s),
s2 AS (SELECT s.*, (SELECT min(e.event_ts) FROM ev e WHERE e.session_id = s.session_id
                     AND e.event_type = 'add_to_cart' AND e.event_ts >= s.t1) AS t2 FROM s1 s),
s3 AS (SELECT s.*, (SELECT min(e.event_ts) FROM ev e WHERE e.session_id = s.session_id
                     AND e.event_type = 'checkout_started' AND e.event_ts >= s.t2) AS t3 FROM s2 s),
s4 AS (SELECT s.*, (SELECT min(e.event_ts) FROM ev e WHERE e.session_id = s.session_id
                     AND e.event_type = 'purchase' AND e.event_ts >= s.t3) AS t4 FROM s3 s)
SELECT event_date, channel,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(t1) AS BIGINT) AS reached_product_view,
       CAST(count(t2) AS BIGINT) AS reached_add_to_cart,
       CAST(count(t3) AS BIGINT) AS reached_checkout_started,
       CAST(count(t4) AS BIGINT) AS reached_purchase
FROM s4
GROUP BY event_date, channel
