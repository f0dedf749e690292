-- The primary and foreign key of every row, before and after cleaning.
-- uses: clean_customers, clean_subscriptions, clean_invoices, clean_usage_events, clean_support_tickets
SELECT 'raw' AS stage, 'customers' AS table_name, customer_id AS id, NULL AS parent_id, signup_date AS day
FROM customers
UNION ALL SELECT 'raw', 'subscriptions', subscription_id, customer_id, start_date FROM subscriptions
UNION ALL SELECT 'raw', 'invoices', invoice_id, subscription_id, invoice_date FROM invoices
UNION ALL SELECT 'raw', 'usage_events', event_id, customer_id, event_date FROM usage_events
UNION ALL SELECT 'raw', 'support_tickets', ticket_id, customer_id, created_date FROM support_tickets
UNION ALL SELECT 'clean', 'customers', customer_id, NULL, signup_date FROM clean_customers
UNION ALL SELECT 'clean', 'subscriptions', subscription_id, customer_id, start_date FROM clean_subscriptions
UNION ALL SELECT 'clean', 'invoices', invoice_id, subscription_id, invoice_date FROM clean_invoices
UNION ALL SELECT 'clean', 'usage_events', event_id, customer_id, event_date FROM clean_usage_events
UNION ALL SELECT 'clean', 'support_tickets', ticket_id, customer_id, created_date FROM clean_support_tickets
