-- One row per order with lines: line sums, voucher applied, completion flag.
SELECT
    o.order_id, o.customer_id, o.order_ts, o.order_date,
    CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
    o.status, o.payment_method, o.province, o.city,
    s.total_items, s.gross_revenue, s.item_discount_amount, o.voucher_amount,
    CAST(s.item_discount_amount + o.voucher_amount AS DECIMAL(14,2)) AS total_discount_amount,
    CAST(greatest(s.line_net - o.voucher_amount, 0) AS DECIMAL(14,2)) AS net_revenue,
    o.shipping_fee, s.total_cogs,
    CAST(CAST(greatest(s.line_net - o.voucher_amount, 0) AS DECIMAL(14,2)) - s.total_cogs AS DECIMAL(14,2)) AS gross_margin,
    CAST(CASE WHEN o.status = 'completed' THEN 1 ELSE 0 END AS INTEGER) AS is_completed_order
FROM (SELECT DISTINCT * FROM stage_orders) o
JOIN (
    SELECT order_id,
           CAST(sum(quantity) AS BIGINT) AS total_items,
           CAST(sum(gross_item_amount) AS DECIMAL(14,2)) AS gross_revenue,
           CAST(sum(item_discount) AS DECIMAL(14,2)) AS item_discount_amount,
           CAST(sum(item_cogs) AS DECIMAL(14,2)) AS total_cogs,
           sum(net_item_amount) AS line_net
    FROM order_line_items
    GROUP BY order_id
) s ON o.order_id = s.order_id
