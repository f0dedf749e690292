-- uses: clean_invoices, monthly_revenue_gap
SELECT (SELECT count(*) FROM clean_invoices) AS invoice_count,
    (SELECT count(DISTINCT invoice_id) FROM clean_invoices) AS distinct_invoices,
    *,
    100 * amount_collected::DOUBLE / nullif(amount_billed, 0) AS collection_rate_pct
FROM (SELECT coalesce(sum(COLUMNS(* EXCLUDE (month, gap_pct))), 0)::DECIMAL(18, 2) FROM monthly_revenue_gap)
