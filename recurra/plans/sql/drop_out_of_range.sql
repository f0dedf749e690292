SELECT * FROM support_tickets WHERE csat_score BETWEEN 1 AND 5
