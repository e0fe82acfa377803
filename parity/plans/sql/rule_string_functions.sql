-- Full names from nullable parts, and upper-cased trimmed cities.
SELECT id, trim(coalesce(PREFIX, '') || ' ' || coalesce(FIRST, '') || ' ' || coalesce(LAST, '')) AS FULLNAME,
       upper(trim(CITY)) AS CITY_UPPER
FROM patients
