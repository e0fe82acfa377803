-- The hand-written side over patients.
SELECT id, FIRST, LAST, coalesce(PREFIX, '') || ' ' || FIRST || ' ' || LAST AS FULLNAME, BIRTHDATE
FROM patients WHERE BIRTHDATE >= DATE '2000-01-01'
