-- uses: upsert_subscriptions
SELECT plan_tier, count(*) AS active_subscriptions, coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr,
    (12 * mrr)::DECIMAL(18, 2) AS arr
FROM upsert_subscriptions
WHERE status = 'Active'
GROUP BY 1
