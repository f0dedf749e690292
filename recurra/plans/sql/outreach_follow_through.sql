-- uses: risk_score_history, clean_customers
WITH flagged AS (
    SELECT customer_id, score_date FROM risk_score_history WHERE risk_flag_count >= 2
), spells AS (
    SELECT customer_id, f.score_date AS first_date, min(l.score_date) AS last_date
    FROM (FROM flagged EXCEPT SELECT customer_id, score_date + 7 FROM flagged) AS f
    JOIN (FROM flagged EXCEPT SELECT customer_id, score_date - 7 FROM flagged) AS l USING (customer_id)
    WHERE l.score_date >= f.score_date
    GROUP BY ALL
)
SELECT s.customer_id, assigned_csm, first_date, last_date, (last_date - first_date) // 7 + 1 AS weeks,
    count(DISTINCT action_date) AS contact_days, (min(action_date) - first_date)::INT AS days_to_contact,
    CASE WHEN last_date = DATE '2025-12-31' THEN 'open' WHEN count(h.score_date) > 0 THEN 'cleared' ELSE 'churned' END
        AS outcome
FROM spells AS s
JOIN clean_customers USING (customer_id)
LEFT JOIN risk_score_history AS h ON h.customer_id = s.customer_id AND h.score_date = last_date + 7
LEFT JOIN retention_actions AS a
    ON a.customer_id = s.customer_id AND action_date BETWEEN first_date AND least(last_date + 6, DATE '2025-12-31')
GROUP BY s.customer_id, assigned_csm, first_date, last_date
