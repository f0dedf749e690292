WITH spellings AS (
    SELECT industry AS raw FROM customers UNION SELECT country FROM customers
), runs AS (
    SELECT raw, regexp_extract_all(
        regexp_replace(raw, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'),
        '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+') AS parts
    FROM spellings WHERE raw IS NOT NULL
), labels AS (
    SELECT raw, nullif(coalesce(array_to_string([upper(p[1]) || lower(p[2:]) FOR p IN parts], ''), ''), 'Nan') AS tidy
    FROM runs
)
SELECT c.* REPLACE (i.tidy AS industry, k.tidy AS country)
FROM customers c
LEFT JOIN labels i ON i.raw = c.industry
LEFT JOIN labels k ON k.raw = c.country
