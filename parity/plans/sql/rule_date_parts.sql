-- Patients born on 29 February (the as-of date 2024-02-29).
SELECT id, FIRST, LAST, BIRTHDATE, GENDER, CITY, STATE, ZIP
FROM patients
WHERE month(BIRTHDATE) = 2 AND day(BIRTHDATE) = 29
