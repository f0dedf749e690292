-- uses: plan_starts, month_ends
SELECT customer_id, month,
    if(ends > month_end, subscription_id, NULL) AS subscription_id,
    if(ends > month_end, plan_tier, NULL) AS plan_tier,
    if(ends > month_end, coalesce(mrr_amount, 0), 0)::DECIMAL(18, 2) AS mrr
FROM plan_starts JOIN month_ends ON start_date <= month_end
QUALIFY start_date = max(start_date) OVER (PARTITION BY customer_id, month)
