-- Columns of patients and patients_loaded by status, key id.
WITH s AS (SELECT column_name FROM (DESCRIBE patients)),
t AS (SELECT column_name FROM (DESCRIBE patients_loaded))
SELECT coalesce(s.column_name, t.column_name) AS column_name,
       CASE WHEN lower(coalesce(s.column_name, t.column_name)) = 'id' THEN 'key'
            WHEN s.column_name IS NOT NULL AND t.column_name IS NOT NULL THEN 'compared'
            WHEN s.column_name IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS status
FROM s FULL OUTER JOIN t ON lower(s.column_name) = lower(t.column_name)
