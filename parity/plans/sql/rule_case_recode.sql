-- Gender recoded and first name doubled.
SELECT id, CASE WHEN GENDER = 'M' THEN '1' WHEN GENDER = 'F' THEN '2' ELSE '0' END AS GENDER_CODE,
       FIRST || FIRST AS FIRST_TWICE
FROM patients
