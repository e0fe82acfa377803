-- Values repeated on one side only, per chosen column.
WITH v AS (
    SELECT 'source' AS side, 'STATE' AS column_name, STATE AS value FROM patients
    UNION ALL SELECT 'source', 'RACE', RACE FROM patients
    UNION ALL SELECT 'source', 'ETHNICITY', ETHNICITY FROM patients
    UNION ALL SELECT 'source', 'MARITAL', MARITAL FROM patients
    UNION ALL SELECT 'source', 'CITY', CITY FROM patients
    UNION ALL SELECT 'target', 'STATE', STATE FROM patients_loaded
    UNION ALL SELECT 'target', 'RACE', RACE FROM patients_loaded
    UNION ALL SELECT 'target', 'ETHNICITY', ETHNICITY FROM patients_loaded
    UNION ALL SELECT 'target', 'MARITAL', MARITAL FROM patients_loaded
    UNION ALL SELECT 'target', 'CITY', CITY FROM patients_loaded
),
c AS (
    SELECT column_name, value, count(*) FILTER (WHERE side = 'source') AS s_n, count(*) FILTER (WHERE side = 'target') AS t_n
    FROM v GROUP BY column_name, value
)
SELECT CASE WHEN s_n >= 2 THEN 'source' ELSE 'target' END AS side, column_name, value
FROM c WHERE (s_n >= 2) <> (t_n >= 2)
