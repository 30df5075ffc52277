-- Typed, normalised order headers: one row per raw row.
SELECT
    order_id, customer_id,
    CAST(order_ts AS TIMESTAMP) AS order_ts,
    CAST(CAST(order_ts AS TIMESTAMP) AS DATE) AS order_date,
    lower(status) AS status,
    lower(payment_method) AS payment_method,
    lower(province) AS province,
    city,
    CAST(voucher_amount AS DECIMAL(14,2)) AS voucher_amount,
    CAST(shipping_fee AS DECIMAL(14,2)) AS shipping_fee
FROM shop_orders
