-- uses: clean_customers, latest_subscription
SELECT company_size_band,
    count(assigned_csm) AS customers_with_csm,
    count(*) - count(assigned_csm) AS customers_without_csm,
    avg(if(status = 'Cancelled', 100, 0)) FILTER (assigned_csm IS NOT NULL) AS churn_pct_with_csm,
    avg(if(status = 'Cancelled', 100, 0)) FILTER (assigned_csm IS NULL) AS churn_pct_without_csm,
    churn_pct_without_csm / nullif(churn_pct_with_csm, 0) AS churn_ratio
FROM clean_customers JOIN latest_subscription USING (customer_id)
GROUP BY 1
