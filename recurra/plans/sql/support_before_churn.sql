-- uses: latest_subscription, clean_support_tickets
WITH accounts AS (
    SELECT s.customer_id, s.status, count(*) FILTER (priority IN ('High', 'Urgent')) >= 2 AS many_high_priority,
        coalesce(avg(csat_score) < 3, false) AS low_csat
    FROM latest_subscription s
    LEFT JOIN clean_support_tickets t
        ON t.customer_id = s.customer_id AND coalesce(end_date, DATE '2025-12-31') - created_date BETWEEN 0 AND 60
    GROUP BY ALL
)
SELECT many_high_priority, low_csat, count(*) AS customers, count(*) FILTER (status = 'Cancelled') AS churned,
    100 * churned / count(*) AS churn_pct
FROM accounts
GROUP BY 1, 2
