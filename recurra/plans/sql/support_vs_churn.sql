-- uses: clean_support_tickets
WITH pairs AS (
    SELECT if(status = 'Cancelled', 'Churned', 'Active') AS customer_status, count(*) AS n, sum(csat_score) AS csat,
        sum((10 * resolution_hours)::BIGINT) AS tenths, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (priority IN ('High', 'Urgent')) AS high_priority_tickets
    FROM clean_support_tickets JOIN subscriptions USING (customer_id)
    GROUP BY ALL
)
SELECT customer_status, (200 * csat + n) // (2 * n) / 100 AS avg_csat,
    sign(tenths) * ((2 * abs(tenths) + n) // (2 * n)) / 10 AS avg_resolution_hours, customers, high_priority_tickets
FROM pairs
