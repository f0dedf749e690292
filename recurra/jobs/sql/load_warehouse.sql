-- uses: record_keys
SELECT table_name, strftime(day, '%Y-%m') AS month, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM record_keys
WHERE stage = 'clean'
GROUP BY ALL
