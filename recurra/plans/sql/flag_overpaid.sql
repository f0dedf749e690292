-- uses: parse_currency
SELECT * REPLACE (amount_paid::DECIMAL(18, 2) AS amount_paid), coalesce(amount_paid > amount_due, false) AS overpaid
FROM parse_currency
