-- uses: booked_invoices, clean_subscriptions
WITH retried AS (
    SELECT i.invoice_id, customer_id, invoice_date, (amount_due - amount_paid)::DECIMAL(18, 2) AS amount_failed,
        attempt_id, attempt_date,
        sum(if(result = 'Succeeded' AND amount > 0, amount, 0))
            OVER (PARTITION BY i.invoice_id ORDER BY attempt_date) AS collected
    FROM booked_invoices AS i
    JOIN clean_subscriptions USING (subscription_id)
    LEFT JOIN (SELECT DISTINCT * FROM payment_attempts WHERE attempt_date <= DATE '2025-12-31') AS a
        ON a.invoice_id = i.invoice_id AND attempt_date > invoice_date
    WHERE invoice_date <= DATE '2025-12-31' AND payment_status = 'Failed' AND amount_due > amount_paid
)
SELECT invoice_id, customer_id, invoice_date, amount_failed, count(attempt_id) AS retries,
    least(max(collected), amount_failed)::DECIMAL(18, 2) AS amount_recovered,
    (amount_failed - amount_recovered)::DECIMAL(18, 2) AS amount_open,
    min(attempt_date) FILTER (collected >= amount_failed) AS recovered_date
FROM retried
GROUP BY invoice_id, customer_id, invoice_date, amount_failed
