-- Marketing return card.
SELECT spend_date, channel, spend_amount, clicks, completed_orders, net_revenue, return_on_ad_spend, customer_acquisition_cost
FROM marketing_roi
ORDER BY spend_date, channel
