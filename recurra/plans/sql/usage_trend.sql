-- uses: clean_usage_events
SELECT customer_id,
    (20 * sum(recent) + count(recent)) // nullif(2 * count(recent), 0) / 10 AS recent_avg_logins,
    (20 * sum(earlier) + count(earlier)) // nullif(2 * count(earlier), 0) / 10 AS prior_avg_logins
FROM (
    SELECT customer_id,
        if(event_date >= DATE '2025-11-05', login_count, NULL) AS recent,
        if(event_date BETWEEN DATE '2025-09-10' AND DATE '2025-11-05', login_count, NULL) AS earlier
    FROM clean_usage_events)
GROUP BY ALL
