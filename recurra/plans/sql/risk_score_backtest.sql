-- uses: risk_score_history, account_snapshots
WITH scores AS (
    SELECT risk_flag_count, count(*) AS observations, count(*) FILTER (s.churned) AS churned
    FROM risk_score_history h
    JOIN account_snapshots s ON series = 'week' AND cutoff = score_date AND s.customer_id = h.customer_id
    WHERE score_date <= DATE '2025-11-01'
    GROUP BY ALL
)
SELECT *, 100 * churned / observations AS churn_pct,
    100 * sum(churned) OVER alerts / sum(observations) OVER alerts AS precision_pct,
    100 * sum(churned) OVER alerts / nullif(sum(churned) OVER (), 0) AS recall_pct
FROM scores
WINDOW alerts AS (ORDER BY risk_flag_count DESC)
