-- uses: current_flags, latest_subscription
SELECT assigned_csm,
    row_number() OVER (
        PARTITION BY assigned_csm ORDER BY risk_flag_count DESC, mrr_amount DESC NULLS LAST, customer_id) AS csm_rank,
    customer_id, company_name, plan_tier, mrr_amount AS mrr,
    usage_flag, ticket_flag, csat_flag, payment_flag, risk_flag_count
FROM latest_subscription JOIN current_flags USING (customer_id)
WHERE status = 'Active' AND risk_flag_count >= 2
