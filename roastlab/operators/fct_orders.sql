-- Orders with lines and a known customer, with channel and margin rate.
SELECT
    t.order_id, t.customer_id, c.acquisition_channel, t.order_ts, t.order_date, t.order_month,
    t.status, t.payment_method, t.province, t.city, t.total_items, t.gross_revenue,
    t.item_discount_amount, t.voucher_amount, t.total_discount_amount, t.net_revenue,
    t.shipping_fee, t.total_cogs, t.gross_margin,
    CASE WHEN t.net_revenue > 0 THEN CAST(CAST((CASE WHEN t.gross_margin < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(t.gross_margin * 100 AS HUGEINT)) * 10000 + CAST(t.net_revenue * 100 AS HUGEINT)) // (2 * CAST(t.net_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS gross_margin_rate,
    t.is_completed_order
FROM order_totals t
JOIN (SELECT DISTINCT * FROM stage_customers) c ON t.customer_id = c.customer_id
