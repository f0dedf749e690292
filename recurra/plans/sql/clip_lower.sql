SELECT * REPLACE (
    if(active_users_count < 0, 0, active_users_count) AS active_users_count,
    if(login_count < 0, 0, login_count) AS login_count)
FROM usage_events
