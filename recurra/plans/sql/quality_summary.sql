-- uses: quality_counts
SELECT count(*) AS issues_checked, sum(rows_affected)::BIGINT AS total_rows_affected FROM quality_counts
