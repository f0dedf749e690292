-- uses: customer_month_mrr, clean_customers
SELECT month[:4] || '-Q' || (month[6:]::INTEGER // 3) AS quarter, acquisition_channel, count(*) AS base_customers,
    sum(was)::DECIMAL(18, 2) AS base_mrr,
    avg(if(mrr > 0, 100, 0)) AS logo_retention_pct,
    100 * sum(mrr)::DOUBLE / base_mrr AS nrr_pct,
    100 * sum(least(mrr, was))::DOUBLE / base_mrr AS grr_pct
FROM (SELECT *, lag(mrr, 3) OVER (PARTITION BY customer_id ORDER BY month) AS was FROM customer_month_mrr)
JOIN clean_customers USING (customer_id)
WHERE was > 0 AND month[6:] IN ('03', '06', '09', '12')
GROUP BY 1, 2
