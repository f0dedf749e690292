-- uses: record_keys, core_tables
SELECT table_name,
    count(*) FILTER (stage = 'raw') AS rows_in,
    count(*) FILTER (stage = 'clean') AS rows_out,
    rows_in - rows_out AS rows_dropped
FROM core_tables LEFT JOIN record_keys USING (table_name)
GROUP BY table_name
