-- Uses: raw_rows
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_versions,
    count(DISTINCT content) FILTER (age = 1) > 1 AS ambiguous
FROM (
    SELECT *, rank() OVER (PARTITION BY table_name, key_value ORDER BY _loaded_at DESC NULLS FIRST) AS age
    FROM raw_rows
)
GROUP BY table_name, key_value
HAVING count(*) > 1
