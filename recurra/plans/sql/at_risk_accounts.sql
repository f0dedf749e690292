-- uses: current_flags, active_plans
SELECT customer_id, company_name, company_size_band, plan_tier, mrr_amount AS mrr, assigned_csm,
    recent_tenths / 10 AS recent_weekly_logins, prior_tenths / 10 AS prior_weekly_logins,
    sign(prior_tenths - recent_tenths)
        * ((2000 * abs(prior_tenths - recent_tenths) + prior_tenths) // nullif(2 * prior_tenths, 0))
        / 10 AS login_decline_pct,
    coalesce(tickets_last_60d, 0) AS tickets_last_60d, coalesce(high_priority_tickets, 0) AS high_priority_tickets,
    coalesce(avg_csat_last_60d, 5) AS avg_csat, if(payment_flag, 'YES', 'NO') AS failed_payment_90d, risk_flag_count
FROM active_plans JOIN current_flags USING (customer_id)
QUALIFY row_number() OVER (ORDER BY risk_flag_count DESC, mrr DESC NULLS LAST, customer_id, subscription_id) <= 50
