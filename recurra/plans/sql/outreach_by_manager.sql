-- uses: outreach_follow_through
SELECT assigned_csm, count(*) AS spells, count(days_to_contact) AS contacted,
    count(*) FILTER (contact_days = 0 AND outcome = 'open') AS still_waiting,
    avg(days_to_contact) AS avg_days_to_contact,
    avg(if(outcome = 'churned', 100, 0)) FILTER (outcome <> 'open' AND contact_days > 0) AS churn_pct_contacted,
    avg(if(outcome = 'churned', 100, 0)) FILTER (outcome <> 'open' AND contact_days = 0) AS churn_pct_not_contacted
FROM outreach_follow_through
GROUP BY assigned_csm
