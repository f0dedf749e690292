-- uses: billing_line_fields
SELECT line_id, field[1] AS invoice_id, field[2] AS subscription_id, try_cast(field[3] AS DATE) AS invoice_date,
    try_cast(regexp_replace(field[4], '[^0-9.]', '', 'g') AS DECIMAL(12, 2))::DECIMAL(18, 2) AS amount_due,
    try_cast(field[5] AS DECIMAL(18, 2)) AS amount_paid,
    field[6] AS payment_status,
    try_cast(field[7] AS DECIMAL(5, 1)) AS discount_pct
FROM billing_line_fields
WHERE verdict = 'ok'
