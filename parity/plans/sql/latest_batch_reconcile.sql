-- Expected patients against the latest delivery of each loaded id.
WITH src AS (
    SELECT p.id, p.BIRTHDATE, p.DEATHDATE, p.SSN, p.DRIVERS, p.PASSPORT, p.PREFIX, p.FIRST, p.LAST, p.SUFFIX, p.MAIDEN,
           p.MARITAL, p.RACE, p.ETHNICITY,
           CASE WHEN p.GENDER = 'M' THEN '1' WHEN p.GENDER = 'F' THEN '2' ELSE '0' END AS GENDER,
           p.BIRTHPLACE, p.ADDRESS, upper(p.CITY) AS CITY, p.STATE, c.STATE_NAME, p.COUNTY, CAST(p.ZIP AS VARCHAR) AS ZIP,
           p.LAT, p.LON, TRY_CAST(p.HEALTHCARE_EXPENSES AS DECIMAL(18,2)) AS HEALTHCARE_EXPENSES,
           TRY_CAST(p.HEALTHCARE_COVERAGE AS DECIMAL(18,2)) AS HEALTHCARE_COVERAGE,
           trim(concat_ws(' ', coalesce(p.PREFIX, ''), coalesce(trim(p.FIRST), ''), coalesce(trim(p.LAST), ''))) AS FULLNAME
    FROM patients p LEFT JOIN state_codes c ON c.STATE = p.STATE
    WHERE p.id IS NOT NULL
),
tgt AS (
    SELECT id, BIRTHDATE, DEATHDATE, SSN, DRIVERS, PASSPORT, PREFIX, FIRST, LAST, SUFFIX, MAIDEN, MARITAL, RACE, ETHNICITY, GENDER, BIRTHPLACE, ADDRESS, CITY, STATE, STATE_NAME, COUNTY, ZIP, LAT, LON, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE, FULLNAME FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, batch_id DESC, "BIRTHDATE" ASC NULLS FIRST, "DEATHDATE" ASC NULLS FIRST, "SSN" ASC NULLS FIRST, "DRIVERS" ASC NULLS FIRST, "PASSPORT" ASC NULLS FIRST, "PREFIX" ASC NULLS FIRST, "FIRST" ASC NULLS FIRST, "LAST" ASC NULLS FIRST, "SUFFIX" ASC NULLS FIRST, "MAIDEN" ASC NULLS FIRST, "MARITAL" ASC NULLS FIRST, "RACE" ASC NULLS FIRST, "ETHNICITY" ASC NULLS FIRST, "GENDER" ASC NULLS FIRST, "BIRTHPLACE" ASC NULLS FIRST, "ADDRESS" ASC NULLS FIRST, "CITY" ASC NULLS FIRST, "STATE" ASC NULLS FIRST, "STATE_NAME" ASC NULLS FIRST, "COUNTY" ASC NULLS FIRST, "ZIP" ASC NULLS FIRST, "LAT" ASC NULLS FIRST, "LON" ASC NULLS FIRST, "HEALTHCARE_EXPENSES" ASC NULLS FIRST, "HEALTHCARE_COVERAGE" ASC NULLS FIRST, "FULLNAME" ASC NULLS FIRST) AS _w
        FROM patients_loaded
    ) WHERE _w = 1
),
s0 AS (SELECT *, count(*) OVER (PARTITION BY "id") AS _n, row_number() OVER (PARTITION BY "id" ORDER BY "BIRTHDATE" ASC NULLS FIRST, "DEATHDATE" ASC NULLS FIRST, "SSN" ASC NULLS FIRST, "DRIVERS" ASC NULLS FIRST, "PASSPORT" ASC NULLS FIRST, "PREFIX" ASC NULLS FIRST, "FIRST" ASC NULLS FIRST, "LAST" ASC NULLS FIRST, "SUFFIX" ASC NULLS FIRST, "MAIDEN" ASC NULLS FIRST, "MARITAL" ASC NULLS FIRST, "RACE" ASC NULLS FIRST, "ETHNICITY" ASC NULLS FIRST, "GENDER" ASC NULLS FIRST, "BIRTHPLACE" ASC NULLS FIRST, "ADDRESS" ASC NULLS FIRST, "CITY" ASC NULLS FIRST, "STATE" ASC NULLS FIRST, "STATE_NAME" ASC NULLS FIRST, "COUNTY" ASC NULLS FIRST, "ZIP" ASC NULLS FIRST, "LAT" ASC NULLS FIRST, "LON" ASC NULLS FIRST, "HEALTHCARE_EXPENSES" ASC NULLS FIRST, "HEALTHCARE_COVERAGE" ASC NULLS FIRST, "FULLNAME" ASC NULLS FIRST) AS _rn FROM src),
t0 AS (SELECT *, count(*) OVER (PARTITION BY "id") AS _n, row_number() OVER (PARTITION BY "id" ORDER BY "BIRTHDATE" ASC NULLS FIRST, "DEATHDATE" ASC NULLS FIRST, "SSN" ASC NULLS FIRST, "DRIVERS" ASC NULLS FIRST, "PASSPORT" ASC NULLS FIRST, "PREFIX" ASC NULLS FIRST, "FIRST" ASC NULLS FIRST, "LAST" ASC NULLS FIRST, "SUFFIX" ASC NULLS FIRST, "MAIDEN" ASC NULLS FIRST, "MARITAL" ASC NULLS FIRST, "RACE" ASC NULLS FIRST, "ETHNICITY" ASC NULLS FIRST, "GENDER" ASC NULLS FIRST, "BIRTHPLACE" ASC NULLS FIRST, "ADDRESS" ASC NULLS FIRST, "CITY" ASC NULLS FIRST, "STATE" ASC NULLS FIRST, "STATE_NAME" ASC NULLS FIRST, "COUNTY" ASC NULLS FIRST, "ZIP" ASC NULLS FIRST, "LAT" ASC NULLS FIRST, "LON" ASC NULLS FIRST, "HEALTHCARE_EXPENSES" ASC NULLS FIRST, "HEALTHCARE_COVERAGE" ASC NULLS FIRST, "FULLNAME" ASC NULLS FIRST) AS _rn FROM tgt),
s AS (SELECT * FROM s0 WHERE _rn = 1),
t AS (SELECT * FROM t0 WHERE _rn = 1),
st AS (
    SELECT s._n AS sn, t._n AS tn,
           CASE WHEN t._n IS NULL THEN 'source_only' WHEN s._n IS NULL THEN 'target_only'
                WHEN (s."BIRTHDATE" IS NOT DISTINCT FROM t."BIRTHDATE") AND (s."DEATHDATE" IS NOT DISTINCT FROM t."DEATHDATE") AND (s."SSN" IS NOT DISTINCT FROM t."SSN") AND (s."DRIVERS" IS NOT DISTINCT FROM t."DRIVERS") AND (s."PASSPORT" IS NOT DISTINCT FROM t."PASSPORT") AND (s."PREFIX" IS NOT DISTINCT FROM t."PREFIX") AND (s."FIRST" IS NOT DISTINCT FROM t."FIRST") AND (s."LAST" IS NOT DISTINCT FROM t."LAST") AND (s."SUFFIX" IS NOT DISTINCT FROM t."SUFFIX") AND (s."MAIDEN" IS NOT DISTINCT FROM t."MAIDEN") AND (s."MARITAL" IS NOT DISTINCT FROM t."MARITAL") AND (s."RACE" IS NOT DISTINCT FROM t."RACE") AND (s."ETHNICITY" IS NOT DISTINCT FROM t."ETHNICITY") AND (s."GENDER" IS NOT DISTINCT FROM t."GENDER") AND (s."BIRTHPLACE" IS NOT DISTINCT FROM t."BIRTHPLACE") AND (s."ADDRESS" IS NOT DISTINCT FROM t."ADDRESS") AND (s."CITY" IS NOT DISTINCT FROM t."CITY") AND (s."STATE" IS NOT DISTINCT FROM t."STATE") AND (s."STATE_NAME" IS NOT DISTINCT FROM t."STATE_NAME") AND (s."COUNTY" IS NOT DISTINCT FROM t."COUNTY") AND (s."ZIP" IS NOT DISTINCT FROM t."ZIP") AND (s."LAT" IS NOT DISTINCT FROM t."LAT") AND (s."LON" IS NOT DISTINCT FROM t."LON") AND (CAST(s."HEALTHCARE_EXPENSES" AS DOUBLE) IS NOT DISTINCT FROM CAST(t."HEALTHCARE_EXPENSES" AS DOUBLE)) AND (CAST(s."HEALTHCARE_COVERAGE" AS DOUBLE) IS NOT DISTINCT FROM CAST(t."HEALTHCARE_COVERAGE" AS DOUBLE)) AND (s."FULLNAME" IS NOT DISTINCT FROM t."FULLNAME") THEN 'matched' ELSE 'mismatched' END AS status
    FROM s FULL OUTER JOIN t ON s."id" IS NOT DISTINCT FROM t."id"
),
c AS (
    SELECT CAST(coalesce(sum(sn), 0) AS BIGINT) AS source_rows, CAST(coalesce(sum(tn), 0) AS BIGINT) AS target_rows,
           count(sn) AS source_distinct_keys, count(tn) AS target_distinct_keys,
           count(*) FILTER (WHERE status = 'matched') AS rows_matched,
           count(*) FILTER (WHERE status = 'mismatched') AS rows_mismatched,
           count(*) FILTER (WHERE status = 'source_only') AS rows_source_only,
           count(*) FILTER (WHERE status = 'target_only') AS rows_target_only
    FROM st
)
SELECT 27 AS columns_shared, 26 AS columns_compared, 0 AS columns_source_only, 0 AS columns_target_only,
       source_rows, target_rows, source_distinct_keys, target_distinct_keys,
       source_rows - source_distinct_keys AS source_duplicate_rows, target_rows - target_distinct_keys AS target_duplicate_rows,
       rows_matched, rows_mismatched, rows_source_only, rows_target_only,
       rows_mismatched + rows_source_only + rows_target_only = 0 AS passed
FROM c
