-- The rows that each of the 17 checks touches.
-- uses: dedup_keep_first, normalize_text, dedup_exact, drop_orphans, clean_subscriptions, clean_invoices
WITH tidied AS (
    SELECT industry FROM normalize_text QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
), plans AS (
    SELECT * FROM subscriptions SEMI JOIN customers USING (customer_id)
), bills AS (
    SELECT * FROM dedup_exact SEMI JOIN plans USING (subscription_id)
), readings AS (
    SELECT * FROM usage_events SEMI JOIN customers USING (customer_id)
)
SELECT 1 AS seq, 'customers' AS table_name, count(*) - count(DISTINCT customer_id) AS rows_affected FROM customers
UNION ALL SELECT 2, 'customers', count(DISTINCT industry) - (SELECT count(DISTINCT industry) FROM tidied)
    FROM dedup_keep_first
UNION ALL SELECT 3, 'customers', count(*) FROM tidied WHERE industry IS NULL
UNION ALL SELECT 4, 'subscriptions', count(*) - (SELECT count(*) FROM plans) FROM subscriptions
UNION ALL SELECT 5, 'subscriptions', count(*) FROM plans WHERE end_date < start_date
UNION ALL SELECT 6, 'subscriptions', count(end_date) FROM plans WHERE status = 'Active'
UNION ALL SELECT 7, 'subscriptions', count(*) FROM plans WHERE mrr_amount < 0
UNION ALL SELECT 8, 'invoices', count(*) - (SELECT count(*) FROM dedup_exact) FROM invoices
UNION ALL SELECT 9, 'invoices', count(*) - (SELECT count(*) FROM bills) FROM dedup_exact
UNION ALL SELECT 10, 'invoices', count(*) FROM bills WHERE contains(amount_due, '$')
UNION ALL SELECT 11, 'invoices', count(*) FROM clean_invoices WHERE amount_paid > amount_due
UNION ALL SELECT 12, 'usage_events', count(*) - (SELECT count(*) FROM readings) FROM usage_events
UNION ALL SELECT 13, 'usage_events', count(*) FROM readings WHERE feature_used IS NULL
UNION ALL SELECT 14, 'usage_events', count(*) FROM readings WHERE login_count < 0 OR active_users_count < 0
UNION ALL SELECT 15, 'support_tickets', count(*) - (SELECT count(*) FROM drop_orphans) FROM support_tickets
UNION ALL SELECT 16, 'support_tickets', count(*) FROM drop_orphans WHERE coalesce(csat_score, 0) NOT BETWEEN 1 AND 5
UNION ALL SELECT 17, 'support_tickets', count(*) FROM drop_orphans
    WHERE csat_score BETWEEN 1 AND 5 AND resolution_hours IS NULL
