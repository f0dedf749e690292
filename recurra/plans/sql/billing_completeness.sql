-- uses: billing_schedule, clean_invoices
WITH expected AS (
    SELECT subscription_id, strftime(invoice_date, '%Y-%m') AS month, amount_due AS expected_amount, true AS due
    FROM billing_schedule
), per_id AS (
    SELECT subscription_id, strftime(invoice_date, '%Y-%m') AS month, invoice_id, max(amount_due) AS amount
    FROM clean_invoices WHERE invoice_date <= DATE '2025-12-31'
    GROUP BY ALL
), billed AS (
    SELECT subscription_id, month, count(*) AS ids, sum(amount)::DECIMAL(18, 2) AS billed_amount
    FROM per_id
    GROUP BY ALL
)
SELECT subscription_id, month,
    CASE
        WHEN ids IS NULL THEN 'not_billed'
        WHEN due IS NULL THEN 'not_expected'
        WHEN ids > 1 THEN 'billed_repeatedly'
        WHEN expected_amount IS NULL OR billed_amount IS NULL THEN 'unknown_amount'
        WHEN expected_amount <> billed_amount THEN 'wrong_amount'
    END AS finding,
    expected_amount, coalesce(ids, 0) AS invoice_count, billed_amount
FROM expected FULL JOIN billed USING (subscription_id, month)
WHERE finding IS NOT NULL
