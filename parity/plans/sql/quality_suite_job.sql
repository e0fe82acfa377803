-- Every quality rule against its table, one verdict per rule.
SELECT 1 AS rule_id, 'patients' AS table_name, 'Length' AS dq_check, 'STATE' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "STATE" IS NOT NULL AND NOT (length("STATE") BETWEEN 2 AND 2)) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "STATE" IS NOT NULL AND NOT (length("STATE") BETWEEN 2 AND 2)) = 0 AS passed FROM patients
UNION ALL
SELECT 2 AS rule_id, 'patients' AS table_name, 'Length' AS dq_check, 'CITY' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "CITY" IS NOT NULL AND NOT (length("CITY") BETWEEN 4 AND 23)) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "CITY" IS NOT NULL AND NOT (length("CITY") BETWEEN 4 AND 23)) = 0 AS passed FROM patients
UNION ALL
SELECT 3 AS rule_id, 'patients' AS table_name, 'Null' AS dq_check, 'SUFFIX' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "SUFFIX" IS NOT NULL) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "SUFFIX" IS NOT NULL) = 0 AS passed FROM patients
UNION ALL
SELECT 4 AS rule_id, 'patients' AS table_name, 'NotBeNull' AS dq_check, 'ETHNICITY' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "ETHNICITY" IS NULL) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "ETHNICITY" IS NULL) = 0 AS passed FROM patients
UNION ALL
SELECT 5 AS rule_id, 'patients' AS table_name, 'Unique' AS dq_check, 'id' AS column_name, count(*) AS element_count,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) AS unexpected_count, NULL AS observed,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY "id") AS _k FROM patients)
UNION ALL
SELECT 6 AS rule_id, 'patients' AS table_name, 'DistinctSet' AS dq_check, 'GENDER' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "GENDER" IS NOT NULL AND CAST("GENDER" AS VARCHAR) NOT IN ('M', 'F')) AS unexpected_count, NULL AS observed, coalesce(count(*) FILTER (WHERE "GENDER" IS NOT NULL AND CAST("GENDER" AS VARCHAR) NOT IN ('M', 'F')) = 0 AND bool_or(CAST("GENDER" AS VARCHAR) = 'M') AND bool_or(CAST("GENDER" AS VARCHAR) = 'F'), FALSE) AS passed FROM patients
UNION ALL
SELECT 7 AS rule_id, 'patients' AS table_name, 'ColumnCount' AS dq_check, 'Table' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, '25' AS observed, TRUE AS passed FROM patients
UNION ALL
SELECT 8 AS rule_id, 'patients' AS table_name, 'Sum' AS dq_check, 'HEALTHCARE_COVERAGE' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, CAST(sum("HEALTHCARE_COVERAGE") AS VARCHAR) AS observed, coalesce(sum("HEALTHCARE_COVERAGE") BETWEEN 0 AND 900000000000, FALSE) AS passed FROM patients
UNION ALL
SELECT 9 AS rule_id, 'patients' AS table_name, 'ColumnOrder' AS dq_check, 'Table' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, 'id,BIRTHDATE,DEATHDATE,SSN,DRIVERS,PASSPORT,PREFIX,FIRST,LAST,SUFFIX,MAIDEN,MARITAL,RACE,ETHNICITY,GENDER,BIRTHPLACE,ADDRESS,CITY,STATE,COUNTY,ZIP,LAT,LON,HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE' AS observed, TRUE AS passed FROM patients
UNION ALL
SELECT 10 AS rule_id, 'patients' AS table_name, 'Regexp' AS dq_check, 'SSN' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "SSN" IS NOT NULL AND NOT regexp_matches("SSN", '^\d{3}-\d{2}-\d{4}$')) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "SSN" IS NOT NULL AND NOT regexp_matches("SSN", '^\d{3}-\d{2}-\d{4}$')) = 0 AS passed FROM patients
UNION ALL
SELECT 11 AS rule_id, 'patients' AS table_name, 'Regexplist' AS dq_check, 'DRIVERS' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "DRIVERS" IS NOT NULL AND NOT (regexp_matches("DRIVERS", '^S\d{8}$') OR regexp_matches("DRIVERS", '^S99\d{6}$'))) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "DRIVERS" IS NOT NULL AND NOT (regexp_matches("DRIVERS", '^S\d{8}$') OR regexp_matches("DRIVERS", '^S99\d{6}$'))) = 0 AS passed FROM patients
UNION ALL
SELECT 12 AS rule_id, 'patients' AS table_name, 'Sum' AS dq_check, 'LON' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, CAST(sum("LON") AS VARCHAR) AS observed, coalesce(sum("LON") BETWEEN -900000000 AND -1, FALSE) AS passed FROM patients
UNION ALL
SELECT 13 AS rule_id, 'patients_loaded' AS table_name, 'DistinctSet' AS dq_check, 'GENDER' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "GENDER" IS NOT NULL AND CAST("GENDER" AS VARCHAR) NOT IN ('1', '2', '0')) AS unexpected_count, NULL AS observed, coalesce(count(*) FILTER (WHERE "GENDER" IS NOT NULL AND CAST("GENDER" AS VARCHAR) NOT IN ('1', '2', '0')) = 0 AND bool_or(CAST("GENDER" AS VARCHAR) = '1') AND bool_or(CAST("GENDER" AS VARCHAR) = '2') AND bool_or(CAST("GENDER" AS VARCHAR) = '0'), FALSE) AS passed FROM patients_loaded
UNION ALL
SELECT 14 AS rule_id, 'patients_loaded' AS table_name, 'Unique' AS dq_check, 'id' AS column_name, count(*) AS element_count,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) AS unexpected_count, NULL AS observed,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY "id") AS _k FROM patients_loaded)
UNION ALL
SELECT 15 AS rule_id, 'patients_loaded' AS table_name, 'NotBeNull' AS dq_check, 'STATE_NAME' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "STATE_NAME" IS NULL) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "STATE_NAME" IS NULL) = 0 AS passed FROM patients_loaded
UNION ALL
SELECT 16 AS rule_id, 'patients_loaded' AS table_name, 'ColumnCount' AS dq_check, 'Table' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, '29' AS observed, TRUE AS passed FROM patients_loaded
UNION ALL
SELECT 17 AS rule_id, 'listings' AS table_name, 'Unique' AS dq_check, 'id' AS column_name, count(*) AS element_count,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) AS unexpected_count, NULL AS observed,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY "id") AS _k FROM listings)
UNION ALL
SELECT 18 AS rule_id, 'listings' AS table_name, 'NotBeNull' AS dq_check, 'price' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "price" IS NULL) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "price" IS NULL) = 0 AS passed FROM listings
UNION ALL
SELECT 19 AS rule_id, 'listings' AS table_name, 'DistinctSet' AS dq_check, 'currency' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "currency" IS NOT NULL AND CAST("currency" AS VARCHAR) NOT IN ('USD', 'NVC', 'EUR')) AS unexpected_count, NULL AS observed, coalesce(count(*) FILTER (WHERE "currency" IS NOT NULL AND CAST("currency" AS VARCHAR) NOT IN ('USD', 'NVC', 'EUR')) = 0 AND bool_or(CAST("currency" AS VARCHAR) = 'USD') AND bool_or(CAST("currency" AS VARCHAR) = 'NVC') AND bool_or(CAST("currency" AS VARCHAR) = 'EUR'), FALSE) AS passed FROM listings
UNION ALL
SELECT 20 AS rule_id, 'listings' AS table_name, 'Length' AS dq_check, 'id' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22)) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22)) = 0 AS passed FROM listings
UNION ALL
SELECT 21 AS rule_id, 'listings' AS table_name, 'Regexp' AS dq_check, 'title' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "title" IS NOT NULL AND NOT regexp_matches("title", '^[A-Z]')) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "title" IS NOT NULL AND NOT regexp_matches("title", '^[A-Z]')) = 0 AS passed FROM listings
UNION ALL
SELECT 22 AS rule_id, 'listings' AS table_name, 'Null' AS dq_check, 'l6' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "l6" IS NOT NULL) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "l6" IS NOT NULL) = 0 AS passed FROM listings
UNION ALL
SELECT 23 AS rule_id, 'listings' AS table_name, 'Sum' AS dq_check, 'rooms' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, CAST(sum("rooms") AS VARCHAR) AS observed, coalesce(sum("rooms") BETWEEN 1 AND 100000000, FALSE) AS passed FROM listings
UNION ALL
SELECT 24 AS rule_id, 'listings_landed' AS table_name, 'Regexp' AS dq_check, 'created_on' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "created_on" IS NOT NULL AND NOT regexp_matches("created_on", '^\d{4}-\d{2}-\d{2}$')) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "created_on" IS NOT NULL AND NOT regexp_matches("created_on", '^\d{4}-\d{2}-\d{2}$')) = 0 AS passed FROM listings_landed
UNION ALL
SELECT 25 AS rule_id, 'listings_landed' AS table_name, 'Regexplist' AS dq_check, 'end_date' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "end_date" IS NOT NULL AND NOT (regexp_matches("end_date", '^\d{4}-\d{2}-\d{2}$') OR regexp_matches("end_date", '^\d{2}/\d{2}/\d{4}$'))) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "end_date" IS NOT NULL AND NOT (regexp_matches("end_date", '^\d{4}-\d{2}-\d{2}$') OR regexp_matches("end_date", '^\d{2}/\d{2}/\d{4}$'))) = 0 AS passed FROM listings_landed
UNION ALL
SELECT 26 AS rule_id, 'listings_landed' AS table_name, 'Length' AS dq_check, 'id' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22)) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22)) = 0 AS passed FROM listings_landed
UNION ALL
SELECT 27 AS rule_id, 'listings_landed' AS table_name, 'Unique' AS dq_check, 'id' AS column_name, count(*) AS element_count,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) AS unexpected_count, NULL AS observed,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY "id") AS _k FROM listings_landed)
UNION ALL
SELECT 28 AS rule_id, 'indicators' AS table_name, 'NotBeNull' AS dq_check, 'Y2015' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "Y2015" IS NULL) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "Y2015" IS NULL) = 0 AS passed FROM indicators
UNION ALL
SELECT 29 AS rule_id, 'indicators' AS table_name, 'Length' AS dq_check, 'CountryCode' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "CountryCode" IS NOT NULL AND NOT (length("CountryCode") BETWEEN 3 AND 3)) AS unexpected_count, NULL AS observed, count(*) FILTER (WHERE "CountryCode" IS NOT NULL AND NOT (length("CountryCode") BETWEEN 3 AND 3)) = 0 AS passed FROM indicators
UNION ALL
SELECT 30 AS rule_id, 'indicators' AS table_name, 'ColumnCount' AS dq_check, 'Table' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, '66' AS observed, TRUE AS passed FROM indicators
UNION ALL
SELECT 31 AS rule_id, 'indicators' AS table_name, 'Length' AS dq_check, 'NoSuchColumn' AS column_name, count(*) AS element_count, NULL::BIGINT AS unexpected_count, 'column not found' AS observed, FALSE AS passed FROM indicators
