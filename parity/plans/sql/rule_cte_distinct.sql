-- Distinct state code and name pairs of patients_loaded that agree with state_codes.
WITH s AS (SELECT DISTINCT STATE, STATE_NAME FROM patients_loaded)
SELECT s.STATE, s.STATE_NAME, c.STATE_FIPS FROM s JOIN state_codes c ON s.STATE = c.STATE
WHERE s.STATE_NAME = c.STATE_NAME
