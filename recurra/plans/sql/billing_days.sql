-- uses: clean_invoices
SELECT subscription_id, invoice_date, count(*) FILTER (payment_status = 'Failed') > 0 AS failed,
    coalesce(sum(amount_due) FILTER (payment_status = 'Failed'), 0) AS amount_failed,
    row_number() OVER (PARTITION BY subscription_id ORDER BY invoice_date) AS day_no
FROM clean_invoices
GROUP BY subscription_id, invoice_date
