-- uses: latest_subscription
SELECT customer_id, week::INTEGER AS week_idx, start_date + 7 * week_idx AS event_date,
    ((stop - event_date) // 7)::INTEGER AS weeks_remaining,
    end_date IS NOT NULL AND weeks_remaining <= 8 AS pre_churn
FROM (
    SELECT *, coalesce(end_date, DATE '2025-12-31') AS stop,
        unnest(range((DATE '2025-12-31' - start_date) // 7 + 1)) AS week
    FROM latest_subscription)
WHERE event_date <= least(stop, DATE '2025-12-31')
