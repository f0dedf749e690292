-- uses: clean_support_tickets
SELECT customer_id, count(*) AS tickets_last_60d,
    count(*) FILTER (priority IN ('High', 'Urgent')) AS high_priority_tickets,
    (200 * sum(csat_score) + count(*)) // (2 * count(*)) / 100 AS avg_csat_last_60d
FROM clean_support_tickets
WHERE created_date >= DATE '2025-11-01'
GROUP BY ALL
