-- uses: latest_subscription, clean_usage_events
SELECT customer_id, plan_tier, end_date, mrr_amount, max(event_date) AS last_login_date,
    sum(login_count)::BIGINT AS logins,
    count(DISTINCT ceil((event_date - end_date) / 30)) AS unbilled_months,
    (unbilled_months * mrr_amount)::DECIMAL(18, 2) AS unbilled_amount
FROM latest_subscription JOIN clean_usage_events USING (customer_id)
WHERE status = 'Cancelled' AND login_count > 0 AND event_date > end_date AND event_date <= DATE '2025-12-31'
GROUP BY 1, 2, 3, 4
