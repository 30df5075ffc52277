-- Days between consecutive completed orders of a customer, per cohort month.
SELECT cohort_month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS repeat_customers,
       CAST(count(*) AS BIGINT) AS repeat_orders,
       CASE WHEN count(*) > 0 THEN CAST(CAST((CASE WHEN sum(gap) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(gap) * 100 AS HUGEINT)) * 100 + CAST(count(*) * 100 AS HUGEINT)) // (2 * CAST(count(*) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS avg_days_between,
       CAST(min(gap) AS INTEGER) AS min_days_between,
       CAST(max(gap) AS INTEGER) AS max_days_between
FROM (
    SELECT cohort_month, customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS gap
    FROM customer_order_sequence
)
WHERE gap IS NOT NULL
GROUP BY cohort_month
