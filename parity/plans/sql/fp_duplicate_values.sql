-- Up to fifty repeated values per chosen patients column, most frequent first.
WITH v AS (
    SELECT 'GENDER' AS column_name, GENDER AS value FROM patients
    UNION ALL SELECT 'RACE', RACE FROM patients
    UNION ALL SELECT 'ETHNICITY', ETHNICITY FROM patients
    UNION ALL SELECT 'MARITAL', MARITAL FROM patients
    UNION ALL SELECT 'STATE', STATE FROM patients
    UNION ALL SELECT 'CITY', CITY FROM patients
    UNION ALL SELECT 'FIRST', FIRST FROM patients
    UNION ALL SELECT 'LAST', LAST FROM patients
),
c AS (SELECT column_name, value, count(*) AS occurrences FROM v GROUP BY column_name, value HAVING count(*) > 1),
r AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, value ASC NULLS FIRST) AS rn FROM c
)
SELECT column_name, value, occurrences FROM r WHERE rn <= 50
