-- uses: active_plans
SELECT customer_id, mrr, row_number() OVER ranking AS revenue_rank,
    (sum(mrr) OVER ranking)::DECIMAL(18, 2) AS cumulative_mrr,
    100 * cumulative_mrr::DOUBLE / nullif(sum(mrr) OVER (), 0) AS cumulative_pct
FROM (SELECT customer_id, coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr FROM active_plans GROUP BY ALL)
WINDOW ranking AS (ORDER BY mrr DESC, customer_id)
