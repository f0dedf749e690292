-- uses: clean_subscriptions, clean_invoices
WITH terms AS (
    SELECT plan_tier, if(status = 'Cancelled', mrr_amount, NULL) AS cancelled FROM clean_subscriptions
    UNION ALL BY NAME
    SELECT lag(plan_tier) OVER history AS plan_tier, lag(mrr_amount) OVER history - mrr_amount AS downgrade
    FROM clean_subscriptions
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
    QUALIFY change_type = 'Downgrade' AND row_number() OVER history > 1
    UNION ALL BY NAME
    SELECT plan_tier, amount_due - amount_paid AS unpaid
    FROM clean_invoices JOIN clean_subscriptions USING (subscription_id)
    WHERE payment_status IN ('Failed', 'Refunded')
)
SELECT plan_tier,
    coalesce(sum(cancelled), 0)::DECIMAL(18, 2) AS cancelled_mrr,
    coalesce(sum(downgrade), 0)::DECIMAL(18, 2) AS downgrade_mrr,
    coalesce(sum(unpaid), 0)::DECIMAL(18, 2) AS unpaid_amount
FROM terms
GROUP BY ALL
