-- uses: clean_invoices
SELECT strftime(invoice_date, '%Y-%m') AS month, payment_status, count(*) AS invoice_count,
    sum(amount_due)::DECIMAL(18, 2) AS amount_billed,
    sum(amount_paid)::DECIMAL(18, 2) AS amount_collected,
    sum(amount_due - amount_paid)::DECIMAL(18, 2) AS revenue_gap
FROM clean_invoices
WHERE payment_status IN ('Failed', 'Refunded')
GROUP BY ALL
