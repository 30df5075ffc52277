-- Units per product: sold in the last 30 days, forecast for them, and forecast for the next 30.
WITH last_day AS (SELECT max(order_date) AS d FROM order_line_items),
sold AS (
    SELECT product_id, date_diff('day', order_date, d) AS age, quantity
    FROM order_line_items, last_day WHERE status = 'completed'
),
level AS (
    SELECT CAST(sum(quantity) FILTER (age < 30) AS DOUBLE) / sum(quantity) FILTER (age < 365) AS now,
           CAST(sum(quantity) FILTER (age BETWEEN 30 AND 59) AS DOUBLE) / sum(quantity) FILTER (age BETWEEN 30 AND 394) AS earlier
    FROM sold
)
SELECT p.product_id,
       CAST(coalesce(sum(quantity) FILTER (age < 30), 0) AS BIGINT) AS actual_units,
       greatest(coalesce(sum(quantity) FILTER (age BETWEEN 30 AND 394) * any_value(earlier), 0), 0) AS backtest_units,
       greatest(coalesce(sum(quantity) FILTER (age < 365) * any_value(now), 0), 0) AS forecast_units
FROM (SELECT DISTINCT product_id FROM stage_products) p
LEFT JOIN sold ON sold.product_id = p.product_id
CROSS JOIN level
GROUP BY p.product_id
