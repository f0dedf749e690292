-- uses: core_tables
WITH cells AS (
    SELECT 'customers' AS table_name, [line_no]::DECIMAL(21, 2)[] AS numbers, [signup_date] AS days,
        [customer_id, company_name, industry, company_size_band, country, acquisition_channel, assigned_csm] AS texts
    FROM customers
    UNION ALL
    SELECT 'subscriptions', [mrr_amount], [start_date, end_date],
        [subscription_id, customer_id, plan_tier, billing_cycle, status, change_type]
    FROM subscriptions
    UNION ALL
    SELECT 'invoices', [amount_paid, discount_pct], [invoice_date],
        [invoice_id, subscription_id, amount_due, payment_status]
    FROM invoices
    UNION ALL
    SELECT 'usage_events', [active_users_count, login_count], [event_date, received_date],
        [event_id, customer_id, feature_used]
    FROM usage_events
    UNION ALL
    SELECT 'support_tickets', [resolution_hours, csat_score], [created_date],
        [ticket_id, customer_id, priority, category]
    FROM support_tickets
)
SELECT coalesce(t.table_name, 'total') AS table_name, count(texts) AS row_count,
    coalesce(sum(len(numbers) - list_count(numbers) + len(days) - list_count(days)), 0)::BIGINT AS missing_values,
    coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_texts,
    coalesce(sum(list_sum([length(cell) FOR cell IN texts])), 0)::BIGINT AS text_length,
    coalesce(sum(list_sum(numbers)), 0)::DECIMAL(38, 2) AS number_total,
    coalesce(sum(list_sum([cell - DATE '1970-01-01' FOR cell IN days])), 0)::BIGINT AS day_total
FROM core_tables AS t LEFT JOIN cells USING (table_name)
GROUP BY ROLLUP (t.table_name)
