-- Rows in which every column is NULL, per side.
SELECT 'source' AS side, count(*) FILTER (WHERE "id" IS NULL AND "BIRTHDATE" IS NULL AND "DEATHDATE" IS NULL AND "SSN" IS NULL AND "DRIVERS" IS NULL AND "PASSPORT" IS NULL AND "PREFIX" IS NULL AND "FIRST" IS NULL AND "LAST" IS NULL AND "SUFFIX" IS NULL AND "MAIDEN" IS NULL AND "MARITAL" IS NULL AND "RACE" IS NULL AND "ETHNICITY" IS NULL AND "GENDER" IS NULL AND "BIRTHPLACE" IS NULL AND "ADDRESS" IS NULL AND "CITY" IS NULL AND "STATE" IS NULL AND "COUNTY" IS NULL AND "ZIP" IS NULL AND "LAT" IS NULL AND "LON" IS NULL AND "HEALTHCARE_EXPENSES" IS NULL AND "HEALTHCARE_COVERAGE" IS NULL) AS null_rows FROM patients
UNION ALL SELECT 'target' AS side, count(*) FILTER (WHERE "id" IS NULL AND "BIRTHDATE" IS NULL AND "DEATHDATE" IS NULL AND "SSN" IS NULL AND "DRIVERS" IS NULL AND "PASSPORT" IS NULL AND "PREFIX" IS NULL AND "FIRST" IS NULL AND "LAST" IS NULL AND "SUFFIX" IS NULL AND "MAIDEN" IS NULL AND "MARITAL" IS NULL AND "RACE" IS NULL AND "ETHNICITY" IS NULL AND "GENDER" IS NULL AND "BIRTHPLACE" IS NULL AND "ADDRESS" IS NULL AND "CITY" IS NULL AND "STATE" IS NULL AND "STATE_NAME" IS NULL AND "COUNTY" IS NULL AND "ZIP" IS NULL AND "LAT" IS NULL AND "LON" IS NULL AND "HEALTHCARE_EXPENSES" IS NULL AND "HEALTHCARE_COVERAGE" IS NULL AND "FULLNAME" IS NULL AND "load_ts" IS NULL AND "batch_id" IS NULL) AS null_rows FROM patients_loaded
