-- uses: dedup_exact, clean_subscriptions
SELECT * REPLACE (
    try_cast(regexp_replace(amount_due, '[^0-9.]', '', 'g') AS DECIMAL(12, 2))::DECIMAL(18, 2) AS amount_due,
    amount_paid::DECIMAL(18, 2) AS amount_paid)
FROM dedup_exact
WHERE subscription_id IN (SELECT subscription_id FROM clean_subscriptions)
