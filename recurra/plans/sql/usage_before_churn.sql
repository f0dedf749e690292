-- uses: latest_subscription, clean_usage_events
SELECT ((end_date - event_date) // 7)::INTEGER AS weeks_before, count(DISTINCT customer_id) AS customers,
    count(*) AS readings, avg(login_count) AS avg_logins, avg(active_users_count) AS avg_active_users
FROM latest_subscription JOIN clean_usage_events USING (customer_id)
WHERE status = 'Cancelled' AND end_date - event_date BETWEEN 0 AND 111
GROUP BY ALL
