-- uses: plan_starts, clean_support_tickets
SELECT strftime(created_date, '%Y-%m') AS month, coalesce(ends > created_date, false) AS has_plan,
    if(ends > created_date, plan_tier, NULL) AS plan_tier, count(*) AS tickets,
    count(*) FILTER (priority IN ('High', 'Urgent')) AS high_priority_tickets,
    count(DISTINCT t.customer_id) AS customers, avg(csat_score) AS avg_csat
FROM clean_support_tickets t
ASOF LEFT JOIN plan_starts p ON p.customer_id = t.customer_id AND created_date >= start_date
GROUP BY 1, 2, 3
