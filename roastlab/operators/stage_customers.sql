-- Typed, normalised customers: one row per raw row.
SELECT
    customer_id,
    CAST(created_at AS TIMESTAMP) AS created_at,
    CAST(CAST(created_at AS TIMESTAMP) AS DATE) AS created_date,
    lower(province) AS province,
    city,
    lower(acquisition_channel) AS acquisition_channel,
    coffee_persona
FROM shop_customers
