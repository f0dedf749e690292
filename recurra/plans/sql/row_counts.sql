-- uses: cleaning_run
SELECT * FROM cleaning_run
UNION ALL
SELECT 'total', sum(rows_in)::BIGINT, sum(rows_out)::BIGINT, sum(rows_dropped)::BIGINT FROM cleaning_run
