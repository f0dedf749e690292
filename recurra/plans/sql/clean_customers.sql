-- uses: normalize_text
SELECT * EXCLUDE (line_no) REPLACE (coalesce(industry, 'Unknown') AS industry)
FROM normalize_text
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
