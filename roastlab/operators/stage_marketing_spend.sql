-- Typed, normalised marketing spend: one row per raw row.
SELECT
    spend_id,
    CAST(spend_date AS DATE) AS spend_date,
    lower(channel) AS channel,
    campaign,
    CAST(spend_amount AS DECIMAL(14,2)) AS spend_amount,
    CAST(impressions AS INTEGER) AS impressions,
    CAST(clicks AS INTEGER) AS clicks
FROM marketing_spend
