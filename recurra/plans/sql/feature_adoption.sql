-- uses: clean_usage_events
SELECT feature_used, count(*) AS readings, count(DISTINCT customer_id) AS customers,
    100 * count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM clean_usage_events) AS adoption_pct
FROM clean_usage_events
GROUP BY 1
