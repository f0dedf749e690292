-- uses: customer_month_mrr
WITH compared AS (
    SELECT month, mrr AS now, coalesce(lag(mrr) OVER history, 0) AS was,
        count(*) FILTER (mrr > 0) OVER history > 1 AS paid_earlier
    FROM customer_month_mrr
    WINDOW history AS (PARTITION BY customer_id ORDER BY month)
)
SELECT month,
    sum(was)::DECIMAL(18, 2) AS opening_mrr,
    sum(if(was = 0 AND NOT paid_earlier, now, 0))::DECIMAL(18, 2) AS new_mrr,
    sum(if(was = 0 AND paid_earlier, now, 0))::DECIMAL(18, 2) AS reactivation_mrr,
    sum(if(was > 0 AND now > was, now - was, 0))::DECIMAL(18, 2) AS expansion_mrr,
    sum(if(now > 0 AND now < was, was - now, 0))::DECIMAL(18, 2) AS contraction_mrr,
    sum(if(now = 0, was, 0))::DECIMAL(18, 2) AS churned_mrr,
    sum(now)::DECIMAL(18, 2) AS closing_mrr
FROM compared
GROUP BY ALL
