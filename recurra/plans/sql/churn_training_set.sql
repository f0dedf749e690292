-- uses: account_snapshots, clean_customers
SELECT cutoff AS cutoff_date, customer_id, plan_tier, mrr, assigned_csm IS NOT NULL AS has_csm,
    recent_sum / nullif(recent_n, 0) AS recent_logins, prior_sum / nullif(prior_n, 0) AS prior_logins,
    coalesce(urgent, 0) AS high_priority_tickets, csat_sum / csat_n AS avg_csat,
    coalesce(failed, 0) AS failed_invoices, churned
FROM account_snapshots JOIN clean_customers USING (customer_id)
WHERE series = 'month'
