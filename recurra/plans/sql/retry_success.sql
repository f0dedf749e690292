WITH tries AS (
    SELECT invoice_id, attempt_date, count(*) FILTER (result = 'Succeeded') > 0 AS paid,
        sum(amount) FILTER (result = 'Succeeded') AS collected
    FROM (SELECT DISTINCT * FROM payment_attempts)
    WHERE attempt_date <= DATE '2025-12-31' AND result IS DISTINCT FROM 'Refunded'
    GROUP BY ALL
)
SELECT (retry.attempt_date - earlier.attempt_date)::INT AS days_waited, count(*) AS retries,
    count(*) FILTER (retry.paid) AS succeeded, coalesce(sum(retry.collected), 0)::DECIMAL(18, 2) AS amount_collected,
    100 * succeeded / retries AS success_pct
FROM tries AS retry
ASOF JOIN tries AS earlier ON earlier.invoice_id = retry.invoice_id AND retry.attempt_date > earlier.attempt_date
WHERE NOT earlier.paid
GROUP BY 1
