-- uses: clean_subscriptions
SELECT * FROM clean_subscriptions WHERE status = 'Active'
