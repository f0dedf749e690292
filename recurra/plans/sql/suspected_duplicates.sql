SELECT 'usage_events' AS table_name, event_id AS record_id,
    min(event_id) OVER (
        PARTITION BY customer_id, event_date, feature_used, active_users_count, login_count) AS repeats_id,
    customer_id, event_date AS day
FROM usage_events
QUALIFY record_id <> repeats_id
UNION ALL
SELECT 'support_tickets', ticket_id,
    min(ticket_id) OVER (
        PARTITION BY customer_id, created_date, priority, category, resolution_hours, csat_score) AS repeats_id,
    customer_id, created_date
FROM support_tickets
QUALIFY ticket_id <> repeats_id
