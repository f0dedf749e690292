-- The subscription that decides each customer's plan from its start day on.
-- uses: clean_subscriptions
SELECT *, coalesce(end_date, DATE 'infinity') AS ends FROM clean_subscriptions
QUALIFY subscription_id = max(subscription_id) OVER (PARTITION BY customer_id, start_date)
