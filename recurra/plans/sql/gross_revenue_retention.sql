-- uses: year_on_year_mrr
SELECT month, sum(was)::DECIMAL(18, 2) AS base_mrr, sum(least(was, now))::DECIMAL(18, 2) AS retained_mrr,
    sum(if(now = 0, was, 0))::DECIMAL(18, 2) AS lost_to_churn,
    sum(if(now > 0 AND now < was, was - now, 0))::DECIMAL(18, 2) AS lost_to_contraction,
    100 * retained_mrr::DOUBLE / base_mrr AS grr_pct
FROM year_on_year_mrr
GROUP BY 1
