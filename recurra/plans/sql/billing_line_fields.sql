-- Every billing line with its unquoted fields and its verdict.
WITH split AS (
    SELECT *, [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS texts
    FROM billing_export_lines
), present AS (
    SELECT *, [if(t IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan'), NULL, t) FOR t IN texts] AS field
    FROM split
)
SELECT line_id, file_name, field,
    CASE
        WHEN line_text = '' THEN 'blank'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){7}') THEN 'bad_shape'
        WHEN field[1] = 'invoice_id' THEN 'header'
        WHEN field[1] IS NULL THEN 'missing_id'
        WHEN try_cast(field[3] AS DATE) IS NULL OR field[3] LIKE '0000%'
            OR NOT regexp_full_match(field[3], '\d{4}-\d\d-\d\d') THEN 'bad_date'
        WHEN NOT regexp_full_match(field[5], '-?\d{1,10}(\.\d{1,20})?')
            OR NOT regexp_full_match(field[7], '-?\d{1,3}(\.\d{1,20})?') THEN 'bad_number'
        ELSE 'ok'
    END AS verdict
FROM present
