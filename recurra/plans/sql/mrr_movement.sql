-- uses: clean_subscriptions
SELECT strftime(start_date, '%Y-%m') AS month, change_type, count(DISTINCT customer_id) AS customers,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr_impact
FROM clean_subscriptions
GROUP BY ALL
