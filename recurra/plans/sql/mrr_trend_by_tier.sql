-- uses: clean_subscriptions, month_ends
SELECT month, plan_tier, count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr, (12 * mrr)::DECIMAL(18, 2) AS arr
FROM clean_subscriptions
JOIN month_ends ON start_date <= month_end AND (end_date IS NULL OR end_date > date_trunc('month', month_end))
GROUP BY 1, 2
