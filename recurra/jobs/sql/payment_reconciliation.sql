-- uses: booked_invoices
WITH logged AS (
    SELECT invoice_id, count(*) AS tries,
        sum(CASE result WHEN 'Succeeded' THEN amount WHEN 'Refunded' THEN -amount END) AS cash
    FROM (SELECT DISTINCT * FROM payment_attempts WHERE attempt_date <= DATE '2025-12-31')
    GROUP BY invoice_id
), matched AS (
    SELECT invoice_id, invoice_date, coalesce(tries, 0) AS attempts,
        coalesce(amount_paid, 0)::DECIMAL(18, 2) AS booked_amount, coalesce(cash, 0)::DECIMAL(18, 2) AS cash_amount,
        (cash_amount - booked_amount)::DECIMAL(18, 2) AS difference
    FROM (FROM booked_invoices WHERE invoice_date <= DATE '2025-12-31') FULL JOIN logged USING (invoice_id)
)
SELECT invoice_id,
    CASE
        WHEN invoice_date IS NULL THEN 'unknown_invoice'
        WHEN attempts = 0 THEN 'no_attempt'
        WHEN difference > 0 THEN 'not_booked'
        ELSE 'not_received'
    END AS finding,
    attempts, booked_amount, cash_amount, difference
FROM matched
WHERE difference <> 0
