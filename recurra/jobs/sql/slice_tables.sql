-- uses: clean_customers, clean_subscriptions, clean_invoices, clean_usage_events, clean_support_tickets
WITH kept AS (
    SELECT subscription_id, customer_id
    FROM clean_subscriptions JOIN clean_customers USING (customer_id)
    WHERE plan_tier IN ('Growth', 'Enterprise')
        AND company_size_band IN ('Mid-Market', 'Enterprise') AND acquisition_channel = 'Outbound Sales'
)
SELECT DISTINCT 'customers' AS table_name, customer_id AS record_id FROM kept
UNION ALL SELECT 'subscriptions', subscription_id FROM kept
UNION ALL SELECT 'invoices', invoice_id FROM clean_invoices SEMI JOIN kept USING (subscription_id)
UNION ALL SELECT 'usage_events', event_id FROM clean_usage_events SEMI JOIN kept USING (customer_id)
UNION ALL SELECT 'support_tickets', ticket_id FROM clean_support_tickets SEMI JOIN kept USING (customer_id)
