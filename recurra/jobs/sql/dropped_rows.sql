-- uses: dedup_exact, clean_subscriptions, drop_orphans
WITH later_lines AS (
    SELECT customer_id FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) > 1
), copies AS (
    SELECT * FROM invoices EXCEPT ALL SELECT * FROM dedup_exact
)
SELECT 'customers' AS table_name, customer_id AS record_id, 'repeated_key' AS reason FROM later_lines
UNION ALL SELECT 'subscriptions', subscription_id, 'orphan' FROM subscriptions ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'invoices', invoice_id, 'exact_copy' FROM copies
UNION ALL SELECT 'invoices', invoice_id, 'orphan' FROM dedup_exact ANTI JOIN clean_subscriptions USING (subscription_id)
UNION ALL SELECT 'usage_events', event_id, 'orphan' FROM usage_events ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'support_tickets', ticket_id, 'orphan' FROM support_tickets ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'support_tickets', ticket_id, 'invalid_csat' FROM drop_orphans
    WHERE coalesce(csat_score, 0) NOT BETWEEN 1 AND 5
