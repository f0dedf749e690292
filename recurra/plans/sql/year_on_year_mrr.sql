-- What the customers who paid twelve months before a month paid then, and pay in that month.
-- uses: customer_month_mrr
SELECT n.month, w.mrr AS was, n.mrr AS now
FROM customer_month_mrr w
JOIN customer_month_mrr n
    ON n.customer_id = w.customer_id AND (n.month || '-01')::DATE = (w.month || '-01')::DATE + INTERVAL 1 YEAR
WHERE w.mrr > 0
