-- uses: clean_subscriptions, clean_invoices
WITH replaced AS (
    SELECT subscription_id, customer_id,
        lead(subscription_id) OVER history AS replaced_by, lead(start_date) OVER history AS replaced_on
    FROM clean_subscriptions
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
)
SELECT subscription_id, customer_id, replaced_by, replaced_on, count(*) AS invoice_count,
    coalesce(sum(amount_due), 0)::DECIMAL(18, 2) AS amount_billed,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS amount_collected
FROM replaced JOIN clean_invoices USING (subscription_id)
WHERE invoice_date >= replaced_on
GROUP BY ALL
