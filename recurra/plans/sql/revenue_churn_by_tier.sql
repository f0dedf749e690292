-- uses: clean_subscriptions
SELECT plan_tier, sum(mrr_amount)::DECIMAL(18, 2) AS total_mrr,
    coalesce(sum(mrr_amount) FILTER (status = 'Cancelled'), 0)::DECIMAL(18, 2) AS churned_mrr,
    (2000 * (100 * churned_mrr)::HUGEINT + (100 * total_mrr)::HUGEINT)
        // nullif(200 * total_mrr, 0)::HUGEINT / 10 AS revenue_churn_pct
FROM clean_subscriptions
GROUP BY 1
