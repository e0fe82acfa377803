-- patients without SSN, DRIVERS and PASSPORT, columns ordered by name.
SELECT "ADDRESS", "BIRTHDATE", "BIRTHPLACE", "CITY", "COUNTY", "DEATHDATE", "ETHNICITY", "FIRST", "GENDER", "HEALTHCARE_COVERAGE", "HEALTHCARE_EXPENSES", "id", "LAST", "LAT", "LON", "MAIDEN", "MARITAL", "PREFIX", "RACE", "STATE", "SUFFIX", "ZIP"
FROM patients
