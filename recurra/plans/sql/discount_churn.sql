-- uses: clean_customers, latest_subscription, implied_discount
SELECT acquisition_channel, discount_pct >= 20 AS heavy_discount, count(*) AS customers,
    count(*) FILTER (status = 'Cancelled') AS churned, 100 * churned / count(*) AS churn_pct,
    100 * sum(d.mrr_amount)::DOUBLE / sum(list_price) AS pct_of_list_price
FROM latest_subscription
JOIN implied_discount d USING (subscription_id)
JOIN clean_customers USING (customer_id)
WHERE discount_pct IS NOT NULL
GROUP BY 1, 2
