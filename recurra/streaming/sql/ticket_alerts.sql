-- uses: clean_support_tickets
WITH urgent AS (
    SELECT * FROM clean_support_tickets WHERE priority IN ('High', 'Urgent')
)
SELECT customer_id, alert_date, count(*) AS high_priority_tickets, avg(csat_score) AS avg_csat
FROM (SELECT DISTINCT customer_id, created_date AS alert_date FROM urgent) JOIN urgent USING (customer_id)
WHERE alert_date - created_date BETWEEN 0 AND 60
GROUP BY ALL
HAVING count(*) >= 2
