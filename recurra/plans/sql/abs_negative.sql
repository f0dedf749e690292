SELECT * REPLACE (abs(mrr_amount) AS mrr_amount) FROM subscriptions
