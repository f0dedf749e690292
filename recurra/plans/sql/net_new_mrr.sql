-- uses: clean_subscriptions
SELECT strftime(start_date, '%Y-%m') AS month,
    coalesce(sum(mrr_amount) FILTER (change_type = 'New'), 0)::DECIMAL(18, 2) AS new_mrr,
    coalesce(sum(mrr_amount) FILTER (change_type = 'Upgrade'), 0)::DECIMAL(18, 2) AS expansion_mrr,
    coalesce(sum(mrr_amount) FILTER (change_type = 'Downgrade'), 0)::DECIMAL(18, 2) AS contraction_mrr,
    coalesce(sum(mrr_amount) FILTER (status = 'Cancelled'), 0)::DECIMAL(18, 2) AS churned_mrr,
    (new_mrr + expansion_mrr - contraction_mrr - churned_mrr)::DECIMAL(18, 2) AS net_new_mrr
FROM clean_subscriptions
GROUP BY 1
