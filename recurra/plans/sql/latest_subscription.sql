-- uses: clean_subscriptions
SELECT * FROM clean_subscriptions
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) = 1
