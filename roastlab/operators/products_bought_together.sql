-- Pairs of products that share a completed order, with their lift over chance.
SELECT t.product_a, t.product_b, t.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_line_items WHERE status = 'completed') / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(DISTINCT x.order_id) AS n
    FROM order_line_items x JOIN order_line_items y ON x.order_id = y.order_id AND x.product_id < y.product_id
    WHERE x.status = 'completed' AND y.status = 'completed'
    GROUP BY 1, 2
) t
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM order_line_items WHERE status = 'completed' GROUP BY 1) a ON a.product_id = t.product_a
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM order_line_items WHERE status = 'completed' GROUP BY 1) b ON b.product_id = t.product_b
