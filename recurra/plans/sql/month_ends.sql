-- The last day of every month from the first start or signup through December 2025.
SELECT last_day(first_day) AS month_end, strftime(first_day, '%Y-%m') AS month
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(day)), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
        AS first_day
    FROM (SELECT start_date AS day FROM subscriptions UNION ALL SELECT signup_date FROM customers))
