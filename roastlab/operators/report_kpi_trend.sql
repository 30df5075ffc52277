-- Daily KPI trend card.
SELECT metric_date, net_revenue, completed_orders, average_order_value, session_conversion_rate, gross_margin_rate
FROM daily_kpis
ORDER BY metric_date
