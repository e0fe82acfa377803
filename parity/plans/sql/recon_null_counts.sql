-- NULL cells per column of each side.
SELECT 'source' AS side, 'id' AS column_name, count(*) - count("id") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'BIRTHDATE' AS column_name, count(*) - count("BIRTHDATE") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'DEATHDATE' AS column_name, count(*) - count("DEATHDATE") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'SSN' AS column_name, count(*) - count("SSN") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'DRIVERS' AS column_name, count(*) - count("DRIVERS") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'PASSPORT' AS column_name, count(*) - count("PASSPORT") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'PREFIX' AS column_name, count(*) - count("PREFIX") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'FIRST' AS column_name, count(*) - count("FIRST") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'LAST' AS column_name, count(*) - count("LAST") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'SUFFIX' AS column_name, count(*) - count("SUFFIX") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'MAIDEN' AS column_name, count(*) - count("MAIDEN") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'MARITAL' AS column_name, count(*) - count("MARITAL") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'RACE' AS column_name, count(*) - count("RACE") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'ETHNICITY' AS column_name, count(*) - count("ETHNICITY") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'GENDER' AS column_name, count(*) - count("GENDER") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'BIRTHPLACE' AS column_name, count(*) - count("BIRTHPLACE") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'ADDRESS' AS column_name, count(*) - count("ADDRESS") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'CITY' AS column_name, count(*) - count("CITY") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'STATE' AS column_name, count(*) - count("STATE") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'COUNTY' AS column_name, count(*) - count("COUNTY") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'ZIP' AS column_name, count(*) - count("ZIP") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'LAT' AS column_name, count(*) - count("LAT") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'LON' AS column_name, count(*) - count("LON") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'HEALTHCARE_EXPENSES' AS column_name, count(*) - count("HEALTHCARE_EXPENSES") AS null_count FROM patients
UNION ALL SELECT 'source' AS side, 'HEALTHCARE_COVERAGE' AS column_name, count(*) - count("HEALTHCARE_COVERAGE") AS null_count FROM patients
UNION ALL SELECT 'target' AS side, 'id' AS column_name, count(*) - count("id") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'BIRTHDATE' AS column_name, count(*) - count("BIRTHDATE") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'DEATHDATE' AS column_name, count(*) - count("DEATHDATE") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'SSN' AS column_name, count(*) - count("SSN") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'DRIVERS' AS column_name, count(*) - count("DRIVERS") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'PASSPORT' AS column_name, count(*) - count("PASSPORT") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'PREFIX' AS column_name, count(*) - count("PREFIX") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'FIRST' AS column_name, count(*) - count("FIRST") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'LAST' AS column_name, count(*) - count("LAST") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'SUFFIX' AS column_name, count(*) - count("SUFFIX") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'MAIDEN' AS column_name, count(*) - count("MAIDEN") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'MARITAL' AS column_name, count(*) - count("MARITAL") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'RACE' AS column_name, count(*) - count("RACE") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'ETHNICITY' AS column_name, count(*) - count("ETHNICITY") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'GENDER' AS column_name, count(*) - count("GENDER") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'BIRTHPLACE' AS column_name, count(*) - count("BIRTHPLACE") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'ADDRESS' AS column_name, count(*) - count("ADDRESS") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'CITY' AS column_name, count(*) - count("CITY") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'STATE' AS column_name, count(*) - count("STATE") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'STATE_NAME' AS column_name, count(*) - count("STATE_NAME") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'COUNTY' AS column_name, count(*) - count("COUNTY") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'ZIP' AS column_name, count(*) - count("ZIP") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'LAT' AS column_name, count(*) - count("LAT") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'LON' AS column_name, count(*) - count("LON") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'HEALTHCARE_EXPENSES' AS column_name, count(*) - count("HEALTHCARE_EXPENSES") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'HEALTHCARE_COVERAGE' AS column_name, count(*) - count("HEALTHCARE_COVERAGE") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'FULLNAME' AS column_name, count(*) - count("FULLNAME") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'load_ts' AS column_name, count(*) - count("load_ts") AS null_count FROM patients_loaded
UNION ALL SELECT 'target' AS side, 'batch_id' AS column_name, count(*) - count("batch_id") AS null_count FROM patients_loaded
