-- Completed orders and revenue per month by the channel of each order's first and last touch.
SELECT order_month, channel,
       CAST(count(*) FILTER (way = 'first') AS BIGINT) AS first_touch_orders,
       CAST(coalesce(sum(net_revenue) FILTER (way = 'first'), 0) AS DECIMAL(18, 2)) AS first_touch_revenue,
       CAST(count(*) FILTER (way = 'last') AS BIGINT) AS last_touch_orders,
       CAST(coalesce(sum(net_revenue) FILTER (way = 'last'), 0) AS DECIMAL(18, 2)) AS last_touch_revenue
FROM (
    SELECT o.order_id, o.order_month, o.net_revenue, unnest(['first', 'last']) AS way,
           unnest([arg_min(e.channel, (e.event_ts, e.event_id)), arg_max(e.channel, (e.event_ts, e.event_id))]) AS channel
    FROM fct_orders o
    LEFT JOIN stage_web_events e
      ON e.customer_id = o.customer_id AND e.event_ts BETWEEN o.order_ts - INTERVAL 30 DAY AND o.order_ts
    WHERE o.status = 'completed'
    GROUP BY o.order_id, o.order_month, o.net_revenue
)
GROUP BY order_month, channel
