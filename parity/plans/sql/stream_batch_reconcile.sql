-- Each loaded batch against the expected row of each id.
WITH x AS (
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
e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "BIRTHDATE" ASC NULLS FIRST, "DEATHDATE" ASC NULLS FIRST, "SSN" ASC NULLS FIRST, "DRIVERS" ASC NULLS FIRST, "PASSPORT" ASC NULLS FIRST, "PREFIX" ASC NULLS FIRST, "FIRST" ASC NULLS FIRST, "LAST" ASC NULLS FIRST, "SUFFIX" ASC NULLS FIRST, "MAIDEN" ASC NULLS FIRST, "MARITAL" ASC NULLS FIRST, "RACE" ASC NULLS FIRST, "ETHNICITY" ASC NULLS FIRST, "GENDER" ASC NULLS FIRST, "BIRTHPLACE" ASC NULLS FIRST, "ADDRESS" ASC NULLS FIRST, "CITY" ASC NULLS FIRST, "STATE" ASC NULLS FIRST, "STATE_NAME" ASC NULLS FIRST, "COUNTY" ASC NULLS FIRST, "ZIP" ASC NULLS FIRST, "LAT" ASC NULLS FIRST, "LON" ASC NULLS FIRST, "HEALTHCARE_EXPENSES" ASC NULLS FIRST, "HEALTHCARE_COVERAGE" ASC NULLS FIRST, "FULLNAME" ASC NULLS FIRST) AS _w FROM x) WHERE _w = 1
),
j AS (
    SELECT l.batch_id, l.load_ts, e.id IS NOT NULL AS has, (l."BIRTHDATE" IS NOT DISTINCT FROM e."BIRTHDATE") AND (l."DEATHDATE" IS NOT DISTINCT FROM e."DEATHDATE") AND (l."SSN" IS NOT DISTINCT FROM e."SSN") AND (l."DRIVERS" IS NOT DISTINCT FROM e."DRIVERS") AND (l."PASSPORT" IS NOT DISTINCT FROM e."PASSPORT") AND (l."PREFIX" IS NOT DISTINCT FROM e."PREFIX") AND (l."FIRST" IS NOT DISTINCT FROM e."FIRST") AND (l."LAST" IS NOT DISTINCT FROM e."LAST") AND (l."SUFFIX" IS NOT DISTINCT FROM e."SUFFIX") AND (l."MAIDEN" IS NOT DISTINCT FROM e."MAIDEN") AND (l."MARITAL" IS NOT DISTINCT FROM e."MARITAL") AND (l."RACE" IS NOT DISTINCT FROM e."RACE") AND (l."ETHNICITY" IS NOT DISTINCT FROM e."ETHNICITY") AND (l."GENDER" IS NOT DISTINCT FROM e."GENDER") AND (l."BIRTHPLACE" IS NOT DISTINCT FROM e."BIRTHPLACE") AND (l."ADDRESS" IS NOT DISTINCT FROM e."ADDRESS") AND (l."CITY" IS NOT DISTINCT FROM e."CITY") AND (l."STATE" IS NOT DISTINCT FROM e."STATE") AND (l."STATE_NAME" IS NOT DISTINCT FROM e."STATE_NAME") AND (l."COUNTY" IS NOT DISTINCT FROM e."COUNTY") AND (l."ZIP" IS NOT DISTINCT FROM e."ZIP") AND (l."LAT" IS NOT DISTINCT FROM e."LAT") AND (l."LON" IS NOT DISTINCT FROM e."LON") AND (CAST(l."HEALTHCARE_EXPENSES" AS DOUBLE) IS NOT DISTINCT FROM CAST(e."HEALTHCARE_EXPENSES" AS DOUBLE)) AND (CAST(l."HEALTHCARE_COVERAGE" AS DOUBLE) IS NOT DISTINCT FROM CAST(e."HEALTHCARE_COVERAGE" AS DOUBLE)) AND (l."FULLNAME" IS NOT DISTINCT FROM e."FULLNAME") AS eq
    FROM patients_loaded l LEFT JOIN e ON e.id = l.id
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE has AND eq) AS matched,
       count(*) FILTER (WHERE has AND NOT eq) AS mismatched, count(*) FILTER (WHERE NOT has) AS no_source,
       min(load_ts) AS first_load_ts
FROM j GROUP BY batch_id
