-- uses: clean_customers, latest_subscription, clean_invoices, clean_usage_events, clean_support_tickets
WITH billing AS (
    SELECT customer_id, count(*) AS bills, sum(amount_due) AS due, sum(amount_paid) AS paid
    FROM clean_invoices JOIN subscriptions USING (subscription_id)
    GROUP BY ALL
), activity AS (
    SELECT customer_id, sum(login_count) AS login_sum, count(DISTINCT nullif(feature_used, 'Unspecified')) AS features,
        max(event_date) FILTER (login_count > 0) AS last_login_date
    FROM clean_usage_events
    GROUP BY ALL
), support AS (
    SELECT customer_id, count(*) AS raised, avg(csat_score) AS avg_csat FROM clean_support_tickets GROUP BY ALL
)
SELECT customer_id, plan_tier, status, coalesce(bills, 0) AS invoice_count,
    coalesce(due, 0)::DECIMAL(18, 2) AS amount_billed, coalesce(paid, 0)::DECIMAL(18, 2) AS amount_collected,
    coalesce(login_sum, 0)::BIGINT AS logins, coalesce(features, 0) AS features_used, last_login_date,
    coalesce(raised, 0) AS tickets, avg_csat
FROM clean_customers
LEFT JOIN latest_subscription USING (customer_id)
LEFT JOIN billing USING (customer_id)
LEFT JOIN activity USING (customer_id)
LEFT JOIN support USING (customer_id)
