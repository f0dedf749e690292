-- uses: arr_snapshot, clean_subscriptions, reconciliation_totals, clean_support_tickets
SELECT current_arr AS arr, total_active_customers AS active_customers,
    (SELECT 100 * count(*) FILTER (status = 'Cancelled') / nullif(count(DISTINCT customer_id), 0)
        FROM clean_subscriptions) AS logo_churn_pct,
    (SELECT collection_rate_pct FROM reconciliation_totals) AS collection_rate_pct,
    (SELECT avg(csat_score) FROM clean_support_tickets) AS avg_csat
FROM arr_snapshot
