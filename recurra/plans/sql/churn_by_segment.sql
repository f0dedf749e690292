-- uses: clean_customers
SELECT segment_kind, segment, count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (status = 'Cancelled') AS churned, 100 * churned / total_customers AS churn_pct
FROM (
    SELECT customer_id, unnest(['industry', 'country', 'company_size_band']) AS segment_kind,
        unnest([industry, country, company_size_band]) AS segment
    FROM clean_customers)
JOIN subscriptions USING (customer_id)
GROUP BY 1, 2
