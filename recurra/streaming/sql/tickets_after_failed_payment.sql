-- uses: clean_support_tickets, failure_days
SELECT DISTINCT ticket_id, failed_on, customer_id, created_date, (created_date - failed_on)::INTEGER AS days_after,
    priority
FROM clean_support_tickets JOIN failure_days USING (customer_id)
WHERE days_after BETWEEN 0 AND 14
