-- uses: weekly_spine
WITH weeks AS (
    SELECT customer_id, week_idx, EXISTS (
        SELECT 1 FROM usage_events u
        WHERE u.customer_id = w.customer_id AND login_count > 0
            AND u.event_date BETWEEN w.event_date AND w.event_date + 6) AS active
    FROM weekly_spine w
), runs AS (
    SELECT *,
        week_idx - max(if(active, week_idx, -1)) OVER (PARTITION BY customer_id ORDER BY week_idx) AS silent_so_far
    FROM weeks
)
SELECT customer_id, count(*) AS total_weeks, count(*) FILTER (NOT active) AS silent_weeks,
    max(silent_so_far)::BIGINT AS longest_silence, arg_max(silent_so_far, week_idx)::BIGINT AS final_silence
FROM runs
GROUP BY ALL
