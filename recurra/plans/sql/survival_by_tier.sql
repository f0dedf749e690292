-- uses: clean_subscriptions
WITH lives AS (
    SELECT first(plan_tier ORDER BY start_date, subscription_id) AS plan_tier, min(start_date) AS since,
        last(if(status = 'Cancelled' AND end_date <= DATE '2025-12-31', end_date, NULL)
            ORDER BY start_date, subscription_id) AS left_on
    FROM clean_subscriptions WHERE start_date <= DATE '2025-12-31'
    GROUP BY customer_id
), exits AS (
    SELECT plan_tier, ((coalesce(left_on, DATE '2025-12-31') - since) // 30)::INTEGER AS tenure_months,
        count(left_on) AS churned, count(*) - count(left_on) AS censored
    FROM lives
    GROUP BY ALL
), exposed AS (
    SELECT plan_tier, tenure_months,
        (sum(churned + censored) OVER (PARTITION BY plan_tier ORDER BY tenure_months DESC))::BIGINT AS at_risk,
        churned, censored
    FROM exits
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_tier ORDER BY tenure_months) AS survival FROM exposed
