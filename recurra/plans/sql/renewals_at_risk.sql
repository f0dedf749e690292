-- uses: clean_subscriptions, current_flags
WITH anniversaries AS (
    SELECT *, (start_date + INTERVAL (unnest(range(1, 2027 - year(start_date)))) YEAR)::DATE AS renewal_date
    FROM clean_subscriptions
    WHERE status = 'Active' AND billing_cycle = 'Annual'
)
SELECT renewal_date, customer_id, subscription_id, plan_tier,
    (12 * mrr_amount)::DECIMAL(18, 2) AS arr, usage_flag, ticket_flag, csat_flag, payment_flag, risk_flag_count
FROM anniversaries AS plan JOIN current_flags USING (customer_id)
WHERE risk_flag_count > 0 AND renewal_date - DATE '2025-12-31' BETWEEN 1 AND 90
    AND (end_date IS NULL OR end_date > renewal_date)
    AND NOT EXISTS (
        SELECT 1 FROM clean_subscriptions AS later
        WHERE later.customer_id = plan.customer_id AND later.start_date <= plan.renewal_date
            AND (later.start_date, later.subscription_id) > (plan.start_date, plan.subscription_id))
