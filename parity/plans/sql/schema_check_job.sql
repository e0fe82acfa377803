-- Declared PAT_S2T target schema against patients_loaded: six counters and a verdict.
WITH d AS (
    SELECT lower(columnname) AS column_name,
           CASE lower(trim(datatype))
               WHEN 'datetime' THEN 'date'
               WHEN 'integer' THEN 'int'
               WHEN 'decimal' THEN 'decimal(' || CASE WHEN trim(length) = '' THEN '10' ELSE trim(length) END || ','
                                  || CASE WHEN trim(scale) = '' THEN '0' ELSE trim(scale) END || ')'
               ELSE lower(trim(datatype)) END AS declared_type
    FROM mapping_columns WHERE mapping_id = 'PAT_S2T' AND lower(tabletype) = 'target'
),
a AS (
    SELECT lower(column_name) AS column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'INTEGER' THEN 'int'
                            WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                            ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE patients_loaded)
),
x AS (
    SELECT coalesce(d.column_name, a.column_name) AS column_name, d.declared_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'declared_only' WHEN d.declared_type IS NULL THEN 'actual_only'
            WHEN d.declared_type = a.actual_type THEN 'matched' ELSE 'type_mismatch' END AS status
    FROM d FULL OUTER JOIN a ON d.column_name = a.column_name
)
SELECT count(declared_type) AS declared_columns, count(actual_type) AS actual_columns,
       count(*) FILTER (WHERE status = 'matched') AS matched, count(*) FILTER (WHERE status = 'type_mismatch') AS type_mismatch,
       count(*) FILTER (WHERE status = 'declared_only') AS declared_only, count(*) FILTER (WHERE status = 'actual_only') AS actual_only,
       count(*) FILTER (WHERE status <> 'matched') = 0 AS passed
FROM x
