-- Monthly spend per paid channel against customers acquired that month through that channel.
SELECT month, channel, spend_amount, new_customers, first_order_revenue,
       CASE WHEN new_customers > 0 THEN CAST(CAST((CASE WHEN spend_amount < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(spend_amount * 100 AS HUGEINT)) * 100 + CAST(new_customers * 100 AS HUGEINT)) // (2 * CAST(new_customers * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) ELSE CAST(0 AS DECIMAL(14,2)) END AS cost_per_new_customer
FROM (
    SELECT s.month, s.channel, s.spend_amount,
           CAST(coalesce(a.n, 0) AS BIGINT) AS new_customers,
           CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS first_order_revenue
    FROM (
        SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month, channel,
               CAST(sum(spend_amount) AS DECIMAL(18,2)) AS spend_amount
        FROM (SELECT DISTINCT * FROM stage_marketing_spend)
        GROUP BY 1, 2
    ) s
    LEFT JOIN (
        SELECT q.cohort_month AS month, c.acquisition_channel AS channel,
               count(DISTINCT q.customer_id) AS n, sum(q.net_revenue) AS revenue
        FROM customer_order_sequence q
        JOIN (SELECT DISTINCT * FROM stage_customers) c ON q.customer_id = c.customer_id
        WHERE q.completed_order_number = 1
        GROUP BY 1, 2
    ) a ON s.month = a.month AND s.channel = a.channel
)
