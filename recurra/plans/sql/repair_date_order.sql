SELECT * REPLACE (if(end_date < start_date, start_date, end_date) AS end_date) FROM subscriptions
