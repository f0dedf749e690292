-- uses: record_keys, core_tables
WITH counted AS (
    SELECT s.stage, t.table_name, t.parent, count(k.id) AS n, count(DISTINCT k.id) AS ids, count(p.id) AS linked
    FROM core_tables t
    JOIN (VALUES ('raw'), ('clean')) AS s (stage) ON true
    LEFT JOIN record_keys k ON k.stage = s.stage AND k.table_name = t.table_name
    LEFT JOIN (SELECT DISTINCT stage, table_name, id FROM record_keys) p
        ON p.stage = s.stage AND p.table_name = t.parent AND p.id = k.parent_id
    GROUP BY ALL
)
SELECT stage, table_name, 'primary_key' AS check_kind, n AS rows_checked, n - ids AS violations FROM counted
UNION ALL
SELECT stage, table_name, 'foreign_key', n, n - linked FROM counted WHERE parent IS NOT NULL
