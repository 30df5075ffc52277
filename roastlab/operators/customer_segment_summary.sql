-- Customers, completed orders, lifetime revenue and revenue share per segment.
SELECT customer_segment, customers, completed_orders, lifetime_revenue,
       CASE WHEN total_revenue > 0 THEN CAST(CAST((CASE WHEN lifetime_revenue < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(lifetime_revenue * 100 AS HUGEINT)) * 10000 + CAST(total_revenue * 100 AS HUGEINT)) // (2 * CAST(total_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS revenue_share
FROM (
    SELECT customer_segment,
           CAST(count(*) AS BIGINT) AS customers,
           CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
           CAST(sum(lifetime_revenue) AS DECIMAL(18,2)) AS lifetime_revenue,
           sum(sum(lifetime_revenue)) OVER () AS total_revenue
    FROM dim_customers
    GROUP BY customer_segment
)
