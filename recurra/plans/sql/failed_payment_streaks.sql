-- uses: billing_days
WITH failed_days AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY subscription_id ORDER BY day_no) AS streak
    FROM billing_days WHERE failed
), streaks AS (
    SELECT subscription_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*) AS failed_days,
        sum(amount_failed)::DECIMAL(18, 2) AS amount_failed, max(day_no) + 1 AS day_no
    FROM failed_days
    GROUP BY subscription_id, streak
    HAVING count(*) >= 2
)
SELECT s.* EXCLUDE (day_no), n.invoice_date AS next_date
FROM streaks s LEFT JOIN billing_days n USING (subscription_id, day_no)
