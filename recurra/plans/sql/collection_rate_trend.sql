-- uses: clean_invoices
WITH months AS (
    SELECT date_trunc('month', invoice_date) AS first_day, count(*) AS invoice_count,
        100 * coalesce(sum(amount_paid), 0)::DOUBLE / nullif(sum(amount_due), 0) AS rate
    FROM clean_invoices
    GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS month, m.invoice_count,
    m.rate AS collection_rate_pct, p.rate AS previous_rate_pct
FROM months m LEFT JOIN months p ON p.first_day + INTERVAL 1 MONTH = m.first_day
