-- uses: clean_usage_events
SELECT customer_id, count(*) AS readings,
    regr_slope(login_count, (event_date - DATE '2025-12-31') / 7) AS slope_per_week,
    regr_intercept(login_count, (event_date - DATE '2025-12-31') / 7) AS fitted_logins
FROM clean_usage_events
WHERE login_count IS NOT NULL AND event_date BETWEEN DATE '2025-09-10' AND DATE '2025-12-31'
GROUP BY ALL
HAVING count(DISTINCT event_date) >= 4
