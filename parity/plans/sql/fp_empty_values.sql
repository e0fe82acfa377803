-- Values empty after trimming spaces, per string column and side.
WITH e AS (
    SELECT 'source' AS side, 'id' AS column_name, count(*) FILTER (WHERE trim("id") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'SSN' AS column_name, count(*) FILTER (WHERE trim("SSN") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'DRIVERS' AS column_name, count(*) FILTER (WHERE trim("DRIVERS") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'PASSPORT' AS column_name, count(*) FILTER (WHERE trim("PASSPORT") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'PREFIX' AS column_name, count(*) FILTER (WHERE trim("PREFIX") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'FIRST' AS column_name, count(*) FILTER (WHERE trim("FIRST") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'LAST' AS column_name, count(*) FILTER (WHERE trim("LAST") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'SUFFIX' AS column_name, count(*) FILTER (WHERE trim("SUFFIX") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'MAIDEN' AS column_name, count(*) FILTER (WHERE trim("MAIDEN") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'MARITAL' AS column_name, count(*) FILTER (WHERE trim("MARITAL") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'RACE' AS column_name, count(*) FILTER (WHERE trim("RACE") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'ETHNICITY' AS column_name, count(*) FILTER (WHERE trim("ETHNICITY") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'GENDER' AS column_name, count(*) FILTER (WHERE trim("GENDER") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'BIRTHPLACE' AS column_name, count(*) FILTER (WHERE trim("BIRTHPLACE") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'ADDRESS' AS column_name, count(*) FILTER (WHERE trim("ADDRESS") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'CITY' AS column_name, count(*) FILTER (WHERE trim("CITY") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'STATE' AS column_name, count(*) FILTER (WHERE trim("STATE") = '') AS empty_count FROM patients
    UNION ALL SELECT 'source' AS side, 'COUNTY' AS column_name, count(*) FILTER (WHERE trim("COUNTY") = '') AS empty_count FROM patients
    UNION ALL SELECT 'target' AS side, 'id' AS column_name, count(*) FILTER (WHERE trim("id") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'SSN' AS column_name, count(*) FILTER (WHERE trim("SSN") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'DRIVERS' AS column_name, count(*) FILTER (WHERE trim("DRIVERS") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'PASSPORT' AS column_name, count(*) FILTER (WHERE trim("PASSPORT") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'PREFIX' AS column_name, count(*) FILTER (WHERE trim("PREFIX") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'FIRST' AS column_name, count(*) FILTER (WHERE trim("FIRST") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'LAST' AS column_name, count(*) FILTER (WHERE trim("LAST") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'SUFFIX' AS column_name, count(*) FILTER (WHERE trim("SUFFIX") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'MAIDEN' AS column_name, count(*) FILTER (WHERE trim("MAIDEN") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'MARITAL' AS column_name, count(*) FILTER (WHERE trim("MARITAL") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'RACE' AS column_name, count(*) FILTER (WHERE trim("RACE") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'ETHNICITY' AS column_name, count(*) FILTER (WHERE trim("ETHNICITY") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'GENDER' AS column_name, count(*) FILTER (WHERE trim("GENDER") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'BIRTHPLACE' AS column_name, count(*) FILTER (WHERE trim("BIRTHPLACE") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'ADDRESS' AS column_name, count(*) FILTER (WHERE trim("ADDRESS") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'CITY' AS column_name, count(*) FILTER (WHERE trim("CITY") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'STATE' AS column_name, count(*) FILTER (WHERE trim("STATE") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'STATE_NAME' AS column_name, count(*) FILTER (WHERE trim("STATE_NAME") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'COUNTY' AS column_name, count(*) FILTER (WHERE trim("COUNTY") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'ZIP' AS column_name, count(*) FILTER (WHERE trim("ZIP") = '') AS empty_count FROM patients_loaded
    UNION ALL SELECT 'target' AS side, 'FULLNAME' AS column_name, count(*) FILTER (WHERE trim("FULLNAME") = '') AS empty_count FROM patients_loaded
)
SELECT side, column_name, empty_count FROM e WHERE empty_count > 0
