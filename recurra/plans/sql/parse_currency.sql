SELECT * REPLACE (
    try_cast(regexp_replace(amount_due, '[^0-9.]', '', 'g') AS DECIMAL(12, 2))::DECIMAL(18, 2) AS amount_due)
FROM invoices
