-- uses: clean_subscriptions
SELECT change_type, count(*) AS subscription_count, count(DISTINCT customer_id) AS customers,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr_impact
FROM clean_subscriptions
GROUP BY ALL
