-- Daily paid spend per channel against same-day completed orders of customers from that channel.
SELECT
    spend_date, channel, spend_amount, impressions, clicks, completed_orders, net_revenue, gross_margin,
    CASE WHEN clicks > 0 THEN CAST(CAST((CASE WHEN spend_amount < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(spend_amount * 100 AS HUGEINT)) * 100 + CAST(clicks * 100 AS HUGEINT)) // (2 * CAST(clicks * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) ELSE CAST(0 AS DECIMAL(14,2)) END AS cost_per_click,
    CASE WHEN spend_amount > 0 THEN CAST(CAST((CASE WHEN net_revenue < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) * 100 + CAST(spend_amount * 100 AS HUGEINT)) // (2 * CAST(spend_amount * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS return_on_ad_spend,
    CASE WHEN completed_orders > 0 THEN CAST(CAST((CASE WHEN spend_amount < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(spend_amount * 100 AS HUGEINT)) * 100 + CAST(completed_orders * 100 AS HUGEINT)) // (2 * CAST(completed_orders * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) ELSE CAST(0 AS DECIMAL(14,2)) END AS customer_acquisition_cost
FROM (
    SELECT s.spend_date, s.channel, s.spend_amount, s.impressions, s.clicks,
           CAST(coalesce(o.n, 0) AS BIGINT) AS completed_orders,
           CAST(coalesce(o.net, 0) AS DECIMAL(14,2)) AS net_revenue,
           CAST(coalesce(o.margin, 0) AS DECIMAL(14,2)) AS gross_margin
    FROM (
        SELECT spend_date, channel,
               CAST(sum(spend_amount) AS DECIMAL(14,2)) AS spend_amount,
               CAST(sum(impressions) AS BIGINT) AS impressions,
               CAST(sum(clicks) AS BIGINT) AS clicks
        FROM (SELECT DISTINCT * FROM stage_marketing_spend)
        GROUP BY spend_date, channel
    ) s
    LEFT JOIN (
        SELECT order_date, acquisition_channel, count(*) AS n, sum(net_revenue) AS net, sum(gross_margin) AS margin
        FROM fct_orders WHERE status = 'completed'
        GROUP BY order_date, acquisition_channel
    ) o ON s.spend_date = o.order_date AND s.channel = o.acquisition_channel
)
