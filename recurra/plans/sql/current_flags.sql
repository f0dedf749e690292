-- Every account with its evidence and flags. Logins are in tenths, so that comparisons are exact.
-- uses: clean_customers, usage_trend, ticket_signals, failed_payments
SELECT *,
    round(10 * recent_avg_logins)::BIGINT AS recent_tenths,
    round(10 * prior_avg_logins)::BIGINT AS prior_tenths,
    coalesce(10 * recent_tenths < 7 * prior_tenths, false) AS usage_flag,
    coalesce(high_priority_tickets >= 2, false) AS ticket_flag,
    coalesce(avg_csat_last_60d < 3, false) AS csat_flag,
    has_failure IS NOT NULL AS payment_flag,
    usage_flag::INTEGER + ticket_flag::INTEGER + csat_flag::INTEGER + payment_flag::INTEGER AS risk_flag_count
FROM clean_customers
LEFT JOIN usage_trend USING (customer_id)
LEFT JOIN ticket_signals USING (customer_id)
LEFT JOIN (SELECT *, true AS has_failure FROM failed_payments) USING (customer_id)
