-- uses: clean_subscriptions
WITH RECURSIVE charges AS (
    SELECT subscription_id, start_date AS invoice_date, mrr_amount, end_date FROM clean_subscriptions
    UNION ALL
    SELECT subscription_id, (invoice_date + INTERVAL 1 MONTH)::DATE, mrr_amount, end_date FROM charges
    WHERE invoice_date <= DATE '2025-12-31'
)
SELECT subscription_id, invoice_date, mrr_amount AS amount_due,
    coalesce(end_date - invoice_date <= 60, false) AS near_cancellation
FROM charges
WHERE invoice_date <= least(end_date, DATE '2025-12-31')
