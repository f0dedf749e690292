-- uses: active_plans
SELECT strftime(start_date, '%Y-%m') AS month, plan_tier, count(DISTINCT customer_id) AS active_customers,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr, (12 * mrr)::DECIMAL(18, 2) AS arr
FROM active_plans
GROUP BY 1, 2
