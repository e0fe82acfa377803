-- patients transformed by mapping PAT_S2T.
SELECT p.id, p.BIRTHDATE, p.DEATHDATE, p.SSN, p.DRIVERS, p.PASSPORT, p.PREFIX, p.FIRST, p.LAST, p.SUFFIX, p.MAIDEN,
           p.MARITAL, p.RACE, p.ETHNICITY,
           CASE WHEN p.GENDER = 'M' THEN '1' WHEN p.GENDER = 'F' THEN '2' ELSE '0' END AS GENDER,
           p.BIRTHPLACE, p.ADDRESS, upper(p.CITY) AS CITY, p.STATE, c.STATE_NAME, p.COUNTY, CAST(p.ZIP AS VARCHAR) AS ZIP,
           p.LAT, p.LON, TRY_CAST(p.HEALTHCARE_EXPENSES AS DECIMAL(18,2)) AS HEALTHCARE_EXPENSES,
           TRY_CAST(p.HEALTHCARE_COVERAGE AS DECIMAL(18,2)) AS HEALTHCARE_COVERAGE,
           trim(concat_ws(' ', coalesce(p.PREFIX, ''), coalesce(trim(p.FIRST), ''), coalesce(trim(p.LAST), ''))) AS FULLNAME
    FROM patients p LEFT JOIN state_codes c ON c.STATE = p.STATE
    WHERE p.id IS NOT NULL
