-- uses: drop_orphans
SELECT * REPLACE (coalesce(resolution_hours, median(resolution_hours) OVER ())::DOUBLE AS resolution_hours)
FROM drop_orphans
WHERE csat_score BETWEEN 1 AND 5
