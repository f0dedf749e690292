-- uses: active_plans
SELECT (12 * sum(mrr_amount))::DECIMAL(18, 2) AS current_arr, sum(mrr_amount)::DECIMAL(18, 2) AS current_mrr,
    count(DISTINCT customer_id) AS total_active_customers
FROM active_plans
