-- uses: repair_date_order
SELECT * REPLACE (abs(mrr_amount)::DECIMAL(18, 2) AS mrr_amount)
FROM repair_date_order
WHERE customer_id IN (SELECT customer_id FROM customers)
