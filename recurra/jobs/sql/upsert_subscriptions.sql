-- uses: subscription_entries
SELECT subscription_id, customer_id, plan_tier, start_date, if(end_date < start_date, start_date, end_date) AS end_date,
    billing_cycle, abs(mrr_amount)::DECIMAL(18, 2) AS mrr_amount, status, change_type, update_id AS last_update_id
FROM (SELECT * FROM subscription_entries QUALIFY entry_no = max(entry_no) OVER (PARTITION BY subscription_id))
WHERE NOT is_deleted AND customer_id IN (SELECT customer_id FROM customers)
