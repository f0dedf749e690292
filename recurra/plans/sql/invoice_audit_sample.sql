-- uses: clean_invoices
WITH draws AS (
    SELECT invoice_id, max(amount_due) AS amount_due, md5('42:' || invoice_id) AS draw
    FROM clean_invoices
    GROUP BY invoice_id
)
(SELECT 'count' AS sample_kind, invoice_id, amount_due FROM draws ORDER BY draw, invoice_id LIMIT 25)
UNION ALL
SELECT 'fraction', invoice_id, amount_due FROM draws WHERE ('0x' || draw[:8])::BIGINT < 0.02 * 4294967296
