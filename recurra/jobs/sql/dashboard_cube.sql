-- uses: clean_customers, clean_subscriptions, clean_invoices
SELECT grouping(industry, company_size_band, acquisition_channel, plan_tier)::INTEGER AS rolled_up,
    industry, company_size_band, acquisition_channel, plan_tier,
    count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT customer_id) FILTER (status = 'Active') AS active_customers,
    coalesce(12 * sum(mrr_amount) FILTER (status = 'Active'), 0)::DECIMAL(18, 2) AS arr,
    count(*) FILTER (status = 'Cancelled') AS churned,
    coalesce(sum(due), 0)::DECIMAL(18, 2) AS amount_billed,
    coalesce(sum(paid), 0)::DECIMAL(18, 2) AS amount_collected
FROM clean_subscriptions
JOIN clean_customers USING (customer_id)
LEFT JOIN (SELECT subscription_id, sum(amount_due) AS due, sum(amount_paid) AS paid FROM clean_invoices GROUP BY ALL)
    USING (subscription_id)
GROUP BY CUBE (industry, company_size_band, acquisition_channel, plan_tier)
HAVING count(*) > 0
