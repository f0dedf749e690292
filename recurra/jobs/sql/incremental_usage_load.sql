-- uses: clean_usage_events
SELECT customer_id, strftime(event_date, '%Y-%m') AS month, count(*) AS readings,
    coalesce(sum(login_count), 0)::BIGINT AS logins,
    max(active_users_count) AS peak_active_users,
    count(*) FILTER (received_date - event_date > 7) AS late_readings
FROM clean_usage_events
GROUP BY ALL
