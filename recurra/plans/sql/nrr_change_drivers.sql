-- uses: customer_month_mrr, clean_customers
WITH bases AS (
    SELECT a.customer_id, a.month, b.mrr AS was, a.mrr AS now
    FROM customer_month_mrr AS a JOIN customer_month_mrr AS b USING (customer_id)
    WHERE (b.month, a.month) IN (('2023-06', '2024-06'), ('2024-12', '2025-12')) AND b.mrr > 0
), labelled AS (
    SELECT *, unnest(['industry', 'country', 'company_size_band', 'acquisition_channel']) AS segment_kind,
        unnest([industry, country, company_size_band, acquisition_channel]) AS segment
    FROM bases JOIN clean_customers USING (customer_id)
), rates AS (
    SELECT month, segment_kind, segment,
        sum(was)::DOUBLE / sum(sum(was)) OVER (PARTITION BY month, segment_kind) AS share,
        100 * sum(if(now = 0, now - was, 0))::DOUBLE / sum(was) AS churn,
        100 * sum(if(now > 0 AND now < was, now - was, 0))::DOUBLE / sum(was) AS contraction,
        100 * sum(if(now > was, now - was, 0))::DOUBLE / sum(was) AS expansion,
        if(month = '2025-12', 1, -1) AS side
    FROM labelled
    GROUP BY month, segment_kind, segment
)
SELECT segment_kind, segment,
    sum(if(side < 0, share, 0)) AS earlier_share,
    sum(if(side > 0, share, 0)) AS later_share,
    later_share * sum(side * churn) AS churn_effect,
    later_share * sum(side * contraction) AS contraction_effect,
    later_share * sum(side * expansion) AS expansion_effect,
    (later_share - earlier_share) * sum(if(side < 0, churn + contraction + expansion, 0)) AS mix_effect
FROM rates
WHERE (SELECT count(DISTINCT month) FROM bases) = 2
GROUP BY segment_kind, segment
