-- uses: clean_customers
SELECT acquisition_channel, count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (status = 'Cancelled') AS churned,
    (2000 * churned + total_customers) // (2 * total_customers) / 10 AS churn_pct
FROM clean_customers JOIN subscriptions USING (customer_id)
GROUP BY 1
