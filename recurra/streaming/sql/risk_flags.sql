-- uses: current_flags
SELECT customer_id, usage_flag, ticket_flag, csat_flag, payment_flag, risk_flag_count
FROM current_flags
WHERE risk_flag_count > 0
