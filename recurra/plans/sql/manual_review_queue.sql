-- uses: clean_subscriptions, clean_invoices
SELECT 'subscriptions' AS table_name, subscription_id AS record_id, customer_id,
    'active_with_end_date' AS reason, mrr_amount AS amount
FROM clean_subscriptions
WHERE status = 'Active' AND end_date IS NOT NULL
UNION ALL
SELECT 'invoices', invoice_id, customer_id, 'overpaid', (amount_paid - amount_due)::DECIMAL(18, 2)
FROM clean_invoices JOIN clean_subscriptions USING (subscription_id)
WHERE amount_paid > amount_due
