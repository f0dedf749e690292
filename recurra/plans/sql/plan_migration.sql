-- uses: customer_month_states
SELECT state AS from_state, next_state AS to_state, count(*) AS moves,
    sum(next_mrr - mrr)::DECIMAL(18, 2) AS mrr_change,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS probability
FROM customer_month_states
WHERE next_state IS NOT NULL
GROUP BY state, next_state
