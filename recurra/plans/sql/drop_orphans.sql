SELECT * FROM support_tickets WHERE customer_id IN (SELECT customer_id FROM customers)
