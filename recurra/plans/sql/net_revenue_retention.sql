-- uses: year_on_year_mrr
SELECT month, count(*) AS base_customers, sum(was)::DECIMAL(18, 2) AS base_mrr, sum(now)::DECIMAL(18, 2) AS current_mrr,
    100 * current_mrr::DOUBLE / base_mrr AS nrr_pct
FROM year_on_year_mrr
GROUP BY 1
