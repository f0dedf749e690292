-- uses: active_plans
WITH tiers AS (
    SELECT plan_tier, count(DISTINCT customer_id) AS active_customers, sum(mrr_amount)::DECIMAL(18, 2) AS mrr,
        (100 * sum(sum(mrr_amount)) OVER ())::HUGEINT AS all_cents
    FROM active_plans
    GROUP BY plan_tier
)
SELECT plan_tier, active_customers, mrr, (12 * mrr)::DECIMAL(18, 2) AS arr,
    (2000 * (100 * mrr)::HUGEINT + all_cents) // nullif(2 * all_cents, 0) / 10 AS pct_of_total_mrr
FROM tiers
