-- uses: reconciliation_totals, mrr_by_start_month, arr_snapshot, mrr_by_tier, mrr_movement, net_new_mrr
-- uses: payment_leakage, logo_churn_by_tier, revenue_churn_by_tier, churn_by_channel, support_vs_churn
-- uses: at_risk_accounts
SELECT report_name, row_count, coalesce(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'reconciliation_totals', count(*), sum(amount_billed) FROM reconciliation_totals
    UNION ALL SELECT 'mrr_by_start_month', count(*), sum(mrr) FROM mrr_by_start_month
    UNION ALL SELECT 'arr_snapshot', count(*), sum(current_mrr) FROM arr_snapshot
    UNION ALL SELECT 'mrr_by_tier', count(*), sum(mrr) FROM mrr_by_tier
    UNION ALL SELECT 'mrr_movement', count(*), sum(mrr_impact) FROM mrr_movement
    UNION ALL SELECT 'net_new_mrr', count(*), sum(n.net_new_mrr) FROM net_new_mrr n
    UNION ALL SELECT 'payment_leakage', count(*), sum(revenue_gap) FROM payment_leakage
    UNION ALL SELECT 'logo_churn_by_tier', count(*), sum(churned_customers)::BIGINT FROM logo_churn_by_tier
    UNION ALL SELECT 'revenue_churn_by_tier', count(*), sum(churned_mrr) FROM revenue_churn_by_tier
    UNION ALL SELECT 'churn_by_channel', count(*), sum(churned)::BIGINT FROM churn_by_channel
    UNION ALL SELECT 'support_vs_churn', count(*), sum(high_priority_tickets)::BIGINT FROM support_vs_churn
    UNION ALL SELECT 'at_risk_accounts', count(*), sum(risk_flag_count)::BIGINT FROM at_risk_accounts
) AS reports (report_name, row_count, total)
