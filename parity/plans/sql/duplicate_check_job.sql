-- Rows, distinct ids (NULL one value) and surplus rows per side.
WITH s AS (
    SELECT 'source' AS side, count(*) AS row_count,
           count(DISTINCT id) + CASE WHEN count(*) > count(id) THEN 1 ELSE 0 END AS distinct_keys
    FROM patients
    UNION ALL
    SELECT 'target', count(*), count(DISTINCT id) + CASE WHEN count(*) > count(id) THEN 1 ELSE 0 END
    FROM patients_loaded
)
SELECT side, row_count, distinct_keys, row_count - distinct_keys AS duplicate_rows, row_count = distinct_keys AS passed
FROM s
