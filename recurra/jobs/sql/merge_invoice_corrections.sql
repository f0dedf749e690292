-- uses: clean_invoices, clean_subscriptions, ingest_billing_files
WITH candidates AS (
    SELECT * FROM clean_invoices
    UNION ALL BY NAME
    SELECT * FROM ingest_billing_files SEMI JOIN clean_subscriptions USING (subscription_id)
)
SELECT * EXCLUDE (line_id),
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN invoice_id IN (SELECT invoice_id FROM clean_invoices) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_id
    ORDER BY line_id DESC NULLS LAST, invoice_date DESC, subscription_id DESC, amount_due DESC NULLS LAST,
        amount_paid DESC NULLS LAST, payment_status DESC NULLS LAST, discount_pct DESC NULLS LAST)
