-- uses: clean_subscriptions
SELECT plan_tier, count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (status = 'Cancelled') AS churned_customers,
    (2000 * churned_customers + total_customers) // (2 * total_customers) / 10 AS logo_churn_pct
FROM clean_subscriptions
GROUP BY 1
