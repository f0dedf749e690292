-- uses: clean_invoices, clean_subscriptions
SELECT plan_tier,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
    count(*) AS invoice_count, count(DISTINCT customer_id) AS customers,
    sum(amount_due - amount_paid)::DECIMAL(18, 2) AS amount_open,
    sum(if(status = 'Active', amount_due - amount_paid, 0))::DECIMAL(18, 2) AS amount_open_active
FROM (SELECT *, DATE '2025-12-31' - invoice_date AS age FROM clean_invoices)
JOIN clean_subscriptions USING (subscription_id)
WHERE age >= 0 AND payment_status = 'Failed' AND amount_due > amount_paid
GROUP BY ALL
