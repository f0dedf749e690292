-- uses: account_snapshots
SELECT cutoff AS score_date, customer_id,
    coalesce(
        10 * ((20 * recent_sum + recent_n) // nullif(2 * recent_n, 0))
            < 7 * ((20 * prior_sum + prior_n) // nullif(2 * prior_n, 0)), false) AS usage_flag,
    coalesce(urgent >= 2, false) AS ticket_flag,
    coalesce((200 * csat_sum + csat_n) // (2 * csat_n) < 300, false) AS csat_flag,
    failed IS NOT NULL AS payment_flag,
    usage_flag::INTEGER + ticket_flag::INTEGER + csat_flag::INTEGER + payment_flag::INTEGER AS risk_flag_count
FROM account_snapshots
WHERE series = 'week'
