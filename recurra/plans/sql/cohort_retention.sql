-- uses: customer_month_mrr, clean_customers, month_ends
SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
    date_diff('month', signup_date, month_end)::INTEGER AS months_since_signup,
    count(*) AS cohort_size, count(*) FILTER (m.mrr > 0) AS retained_customers,
    100 * retained_customers / cohort_size AS retention_pct,
    coalesce(sum(m.mrr), 0)::DECIMAL(18, 2) AS mrr
FROM clean_customers
JOIN month_ends ON signup_date <= month_end
LEFT JOIN customer_month_mrr m USING (customer_id, month)
GROUP BY 1, 2
