-- NULL counts per shared column of patients and patients_loaded; pairs zero on both sides left out.
WITH n AS (
    SELECT 'id' AS column_name, (SELECT count(*) FROM patients WHERE "id" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "id" IS NULL) AS target_nulls
    UNION ALL SELECT 'BIRTHDATE' AS column_name, (SELECT count(*) FROM patients WHERE "BIRTHDATE" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "BIRTHDATE" IS NULL) AS target_nulls
    UNION ALL SELECT 'DEATHDATE' AS column_name, (SELECT count(*) FROM patients WHERE "DEATHDATE" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "DEATHDATE" IS NULL) AS target_nulls
    UNION ALL SELECT 'SSN' AS column_name, (SELECT count(*) FROM patients WHERE "SSN" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "SSN" IS NULL) AS target_nulls
    UNION ALL SELECT 'DRIVERS' AS column_name, (SELECT count(*) FROM patients WHERE "DRIVERS" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "DRIVERS" IS NULL) AS target_nulls
    UNION ALL SELECT 'PASSPORT' AS column_name, (SELECT count(*) FROM patients WHERE "PASSPORT" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "PASSPORT" IS NULL) AS target_nulls
    UNION ALL SELECT 'PREFIX' AS column_name, (SELECT count(*) FROM patients WHERE "PREFIX" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "PREFIX" IS NULL) AS target_nulls
    UNION ALL SELECT 'FIRST' AS column_name, (SELECT count(*) FROM patients WHERE "FIRST" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "FIRST" IS NULL) AS target_nulls
    UNION ALL SELECT 'LAST' AS column_name, (SELECT count(*) FROM patients WHERE "LAST" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "LAST" IS NULL) AS target_nulls
    UNION ALL SELECT 'SUFFIX' AS column_name, (SELECT count(*) FROM patients WHERE "SUFFIX" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "SUFFIX" IS NULL) AS target_nulls
    UNION ALL SELECT 'MAIDEN' AS column_name, (SELECT count(*) FROM patients WHERE "MAIDEN" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "MAIDEN" IS NULL) AS target_nulls
    UNION ALL SELECT 'MARITAL' AS column_name, (SELECT count(*) FROM patients WHERE "MARITAL" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "MARITAL" IS NULL) AS target_nulls
    UNION ALL SELECT 'RACE' AS column_name, (SELECT count(*) FROM patients WHERE "RACE" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "RACE" IS NULL) AS target_nulls
    UNION ALL SELECT 'ETHNICITY' AS column_name, (SELECT count(*) FROM patients WHERE "ETHNICITY" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "ETHNICITY" IS NULL) AS target_nulls
    UNION ALL SELECT 'GENDER' AS column_name, (SELECT count(*) FROM patients WHERE "GENDER" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "GENDER" IS NULL) AS target_nulls
    UNION ALL SELECT 'BIRTHPLACE' AS column_name, (SELECT count(*) FROM patients WHERE "BIRTHPLACE" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "BIRTHPLACE" IS NULL) AS target_nulls
    UNION ALL SELECT 'ADDRESS' AS column_name, (SELECT count(*) FROM patients WHERE "ADDRESS" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "ADDRESS" IS NULL) AS target_nulls
    UNION ALL SELECT 'CITY' AS column_name, (SELECT count(*) FROM patients WHERE "CITY" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "CITY" IS NULL) AS target_nulls
    UNION ALL SELECT 'STATE' AS column_name, (SELECT count(*) FROM patients WHERE "STATE" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "STATE" IS NULL) AS target_nulls
    UNION ALL SELECT 'COUNTY' AS column_name, (SELECT count(*) FROM patients WHERE "COUNTY" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "COUNTY" IS NULL) AS target_nulls
    UNION ALL SELECT 'ZIP' AS column_name, (SELECT count(*) FROM patients WHERE "ZIP" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "ZIP" IS NULL) AS target_nulls
    UNION ALL SELECT 'LAT' AS column_name, (SELECT count(*) FROM patients WHERE "LAT" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "LAT" IS NULL) AS target_nulls
    UNION ALL SELECT 'LON' AS column_name, (SELECT count(*) FROM patients WHERE "LON" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "LON" IS NULL) AS target_nulls
    UNION ALL SELECT 'HEALTHCARE_EXPENSES' AS column_name, (SELECT count(*) FROM patients WHERE "HEALTHCARE_EXPENSES" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "HEALTHCARE_EXPENSES" IS NULL) AS target_nulls
    UNION ALL SELECT 'HEALTHCARE_COVERAGE' AS column_name, (SELECT count(*) FROM patients WHERE "HEALTHCARE_COVERAGE" IS NULL) AS source_nulls, (SELECT count(*) FROM patients_loaded WHERE "HEALTHCARE_COVERAGE" IS NULL) AS target_nulls
)
SELECT column_name, source_nulls, target_nulls, source_nulls = target_nulls AS matched
FROM n WHERE source_nulls > 0 OR target_nulls > 0
