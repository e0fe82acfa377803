-- patients with expenses over 100000 and an SSN starting 999-1, SSN left out.
SELECT "id", "BIRTHDATE", "DEATHDATE", "DRIVERS", "PASSPORT", "PREFIX", "FIRST", "LAST", "SUFFIX", "MAIDEN", "MARITAL", "RACE", "ETHNICITY", "GENDER", "BIRTHPLACE", "ADDRESS", "CITY", "STATE", "COUNTY", "ZIP", "LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE"
FROM patients
WHERE HEALTHCARE_EXPENSES > 100000 AND SSN LIKE '999-1%'
