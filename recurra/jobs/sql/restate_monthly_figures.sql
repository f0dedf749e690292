-- uses: clean_subscriptions, booked_invoices, upsert_subscriptions, merge_invoice_corrections
WITH plans AS (
    SELECT false AS is_restated, * FROM clean_subscriptions
    UNION ALL BY NAME
    SELECT true AS is_restated, * FROM upsert_subscriptions
), bills AS (
    SELECT false AS is_restated, * FROM booked_invoices
    UNION ALL BY NAME
    SELECT true AS is_restated, * FROM merge_invoice_corrections
), balances AS (
    SELECT is_restated, customer_id, day, if(end_date <= day, 0, coalesce(mrr_amount, 0)) AS mrr
    FROM (
        SELECT *, last_day(unnest(range(date_trunc('month', start_date), DATE '2026-01-01', INTERVAL 1 MONTH))) AS day
        FROM plans)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_restated, customer_id, day ORDER BY start_date DESC, subscription_id DESC)
), entries AS (
    SELECT is_restated, customer_id, day, 'closing_mrr' AS figure, mrr AS amount FROM balances
    UNION ALL
    SELECT is_restated, customer_id, day, 'churned_mrr',
        if(mrr = 0, lag(mrr) OVER (PARTITION BY is_restated, customer_id ORDER BY day), 0)
    FROM balances
    UNION ALL
    SELECT is_restated, customer_id, invoice_date, unnest(['amount_billed', 'amount_collected', 'failed_gap']),
        unnest([amount_due, amount_paid, if(payment_status = 'Failed', amount_due - amount_paid, 0)])
    FROM bills JOIN plans USING (is_restated, subscription_id)
    WHERE invoice_date <= DATE '2025-12-31'
), parts AS (
    SELECT strftime(day, '%Y-%m') AS month, figure, customer_id,
        coalesce(sum(amount) FILTER (NOT is_restated), 0) AS was, coalesce(sum(amount) FILTER (is_restated), 0) AS now
    FROM entries
    GROUP BY ALL
)
SELECT month, figure, coalesce(sum(was), 0)::DECIMAL(18, 2) AS published,
    coalesce(sum(now), 0)::DECIMAL(18, 2) AS restated, (restated - published)::DECIMAL(18, 2) AS adjustment,
    count(*) FILTER (was <> now) AS customers_changed
FROM (
    SELECT month, unnest(['closing_mrr', 'churned_mrr', 'amount_billed', 'amount_collected', 'failed_gap']) AS figure
    FROM (SELECT DISTINCT month FROM parts))
LEFT JOIN parts USING (month, figure)
GROUP BY month, figure
