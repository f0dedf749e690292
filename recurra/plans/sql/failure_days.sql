-- Each failed invoice with its customer.
-- uses: clean_subscriptions
SELECT DISTINCT customer_id, invoice_id, invoice_date AS failed_on
FROM invoices JOIN clean_subscriptions USING (subscription_id)
WHERE payment_status = 'Failed'
