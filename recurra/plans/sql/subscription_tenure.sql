-- uses: clean_subscriptions
SELECT subscription_id, customer_id, (coalesce(end_date, DATE '2025-12-31') - start_date)::INTEGER AS tenure_days,
    greatest(1, tenure_days // 30) AS tenure_months
FROM clean_subscriptions
