-- The starting rows and the distinct updates, numbered in the order in which they took effect.
SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at NULLS FIRST, update_id) AS entry_no
FROM (
    SELECT *, false AS is_deleted FROM subscriptions
    UNION ALL BY NAME
    SELECT DISTINCT * FROM subscription_updates)
