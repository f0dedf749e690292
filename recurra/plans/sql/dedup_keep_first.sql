SELECT * EXCLUDE (line_no) FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
