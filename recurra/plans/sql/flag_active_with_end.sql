SELECT *, coalesce(status = 'Active' AND end_date IS NOT NULL, false) AS active_with_end_date FROM subscriptions
