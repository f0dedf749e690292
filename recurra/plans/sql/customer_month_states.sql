-- uses: customer_month_mrr, clean_customers
SELECT *, lead(state) OVER history AS next_state, lead(mrr) OVER history AS next_mrr
FROM (
    SELECT customer_id, acquisition_channel, month, mrr,
        CASE
            WHEN mrr = 0 THEN 'Inactive'
            WHEN plan_tier IN ('Starter', 'Growth', 'Enterprise') THEN plan_tier
            ELSE 'Other'
        END AS state
    FROM customer_month_mrr JOIN clean_customers USING (customer_id))
WINDOW history AS (PARTITION BY customer_id ORDER BY month)
