-- Every account with a plan in force on a weekly or month-end cutoff, with the facts that lead up to that day.
-- uses: plan_starts, clean_usage_events, clean_support_tickets, failure_days
WITH cutoffs AS (
    SELECT 'week' AS series, DATE '2025-12-31' - 7 * n::INTEGER AS cutoff FROM range(52) AS r (n)
    UNION ALL
    SELECT 'month', last_day(DATE '2024-01-01' + INTERVAL (n) MONTH) FROM range(22) AS r (n)
), in_force AS (
    SELECT series, cutoff, customer_id, plan_tier, coalesce(mrr_amount, 0)::DECIMAL(18, 2) AS mrr
    FROM cutoffs JOIN plan_starts ON start_date <= cutoff
    QUALIFY start_date = max(start_date) OVER (PARTITION BY series, cutoff, customer_id) AND ends > cutoff
), outcomes AS (
    SELECT f.*, later.ends <= cutoff + 60 AS churned
    FROM in_force f ASOF JOIN plan_starts later ON later.customer_id = f.customer_id AND cutoff + 60 >= start_date
), logins AS (
    SELECT series, cutoff, customer_id,
        sum(login_count) FILTER (event_date >= cutoff - 56) AS recent_sum,
        count(login_count) FILTER (event_date >= cutoff - 56) AS recent_n,
        sum(login_count) FILTER (event_date <= cutoff - 56) AS prior_sum,
        count(login_count) FILTER (event_date <= cutoff - 56) AS prior_n
    FROM cutoffs JOIN clean_usage_events ON event_date BETWEEN cutoff - 112 AND cutoff
    GROUP BY ALL
), tickets AS (
    SELECT series, cutoff, customer_id, count(*) FILTER (priority IN ('High', 'Urgent')) AS urgent,
        sum(csat_score) AS csat_sum, count(*) AS csat_n
    FROM cutoffs JOIN clean_support_tickets ON created_date BETWEEN cutoff - 60 AND cutoff
    GROUP BY ALL
), failures AS (
    SELECT series, cutoff, customer_id, count(DISTINCT invoice_id) AS failed
    FROM cutoffs JOIN failure_days ON failed_on BETWEEN cutoff - 90 AND cutoff
    GROUP BY ALL
)
SELECT * FROM outcomes
LEFT JOIN logins USING (series, cutoff, customer_id)
LEFT JOIN tickets USING (series, cutoff, customer_id)
LEFT JOIN failures USING (series, cutoff, customer_id)
