-- uses: subscription_entries
SELECT e.subscription_id, (row_number() OVER (PARTITION BY e.subscription_id ORDER BY e.entry_no))::INTEGER AS version,
    e.updated_at AS valid_from, n.updated_at AS valid_to,
    e.plan_tier, e.end_date, e.mrr_amount::DECIMAL(18, 2) AS mrr_amount, e.status
FROM subscription_entries e
LEFT JOIN subscription_entries n ON n.subscription_id = e.subscription_id AND n.entry_no = e.entry_no + 1
WHERE NOT e.is_deleted
