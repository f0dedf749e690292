-- uses: clip_lower
SELECT * REPLACE (coalesce(feature_used, 'Unspecified') AS feature_used)
FROM clip_lower
WHERE customer_id IN (SELECT customer_id FROM customers)
