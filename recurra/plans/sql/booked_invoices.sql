-- uses: clean_invoices
SELECT * FROM clean_invoices
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_id
    ORDER BY invoice_date DESC, subscription_id DESC, amount_due DESC NULLS LAST, amount_paid DESC NULLS LAST,
        payment_status DESC NULLS LAST, discount_pct DESC NULLS LAST)
