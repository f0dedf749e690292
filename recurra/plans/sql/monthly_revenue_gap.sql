-- uses: clean_invoices
SELECT strftime(invoice_date, '%Y-%m') AS month,
    coalesce(sum(amount_due), 0)::DECIMAL(18, 2) AS amount_billed,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS amount_collected,
    (amount_billed - amount_collected)::DECIMAL(18, 2) AS revenue_gap,
    100 * revenue_gap::DOUBLE / nullif(amount_billed, 0) AS gap_pct,
    coalesce(sum(amount_due - amount_paid) FILTER (payment_status = 'Failed'), 0)::DECIMAL(18, 2) AS failed_gap,
    coalesce(sum(amount_due - amount_paid) FILTER (payment_status = 'Refunded'), 0)::DECIMAL(18, 2) AS refunded_gap,
    (revenue_gap - failed_gap - refunded_gap)::DECIMAL(18, 2) AS other_gap
FROM clean_invoices
GROUP BY 1
