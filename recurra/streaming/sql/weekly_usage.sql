-- uses: clean_usage_events
SELECT date_trunc('week', event_date)::DATE AS week_start, feature_used, count(*) AS readings,
    coalesce(sum(login_count), 0)::BIGINT AS logins, coalesce(sum(active_users_count), 0)::BIGINT AS active_users
FROM clean_usage_events
GROUP BY ALL
