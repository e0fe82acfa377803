-- Up to ten distinct offending values per row-level rule, most frequent first.
WITH v AS (
    SELECT 1 AS rule_id, CAST("STATE" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "STATE" IS NOT NULL AND NOT (length("STATE") BETWEEN 2 AND 2) GROUP BY "STATE"
    UNION ALL SELECT 2 AS rule_id, CAST("CITY" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "CITY" IS NOT NULL AND NOT (length("CITY") BETWEEN 4 AND 23) GROUP BY "CITY"
    UNION ALL SELECT 3 AS rule_id, CAST("SUFFIX" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "SUFFIX" IS NOT NULL GROUP BY "SUFFIX"
    UNION ALL SELECT 4 AS rule_id, CAST("ETHNICITY" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "ETHNICITY" IS NULL GROUP BY "ETHNICITY"
    UNION ALL SELECT 5 AS rule_id, CAST("id" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "id" IS NOT NULL GROUP BY "id" HAVING count(*) > 1
    UNION ALL SELECT 6 AS rule_id, CAST("GENDER" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "GENDER" IS NOT NULL AND CAST("GENDER" AS VARCHAR) NOT IN ('M', 'F') GROUP BY "GENDER"
    UNION ALL SELECT 10 AS rule_id, CAST("SSN" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "SSN" IS NOT NULL AND NOT regexp_matches("SSN", '^\d{3}-\d{2}-\d{4}$') GROUP BY "SSN"
    UNION ALL SELECT 11 AS rule_id, CAST("DRIVERS" AS VARCHAR) AS value, count(*) AS occurrences FROM patients WHERE "DRIVERS" IS NOT NULL AND NOT (regexp_matches("DRIVERS", '^S\d{8}$') OR regexp_matches("DRIVERS", '^S99\d{6}$')) GROUP BY "DRIVERS"
    UNION ALL SELECT 13 AS rule_id, CAST("GENDER" AS VARCHAR) AS value, count(*) AS occurrences FROM patients_loaded WHERE "GENDER" IS NOT NULL AND CAST("GENDER" AS VARCHAR) NOT IN ('1', '2', '0') GROUP BY "GENDER"
    UNION ALL SELECT 14 AS rule_id, CAST("id" AS VARCHAR) AS value, count(*) AS occurrences FROM patients_loaded WHERE "id" IS NOT NULL GROUP BY "id" HAVING count(*) > 1
    UNION ALL SELECT 15 AS rule_id, CAST("STATE_NAME" AS VARCHAR) AS value, count(*) AS occurrences FROM patients_loaded WHERE "STATE_NAME" IS NULL GROUP BY "STATE_NAME"
    UNION ALL SELECT 17 AS rule_id, CAST("id" AS VARCHAR) AS value, count(*) AS occurrences FROM listings WHERE "id" IS NOT NULL GROUP BY "id" HAVING count(*) > 1
    UNION ALL SELECT 18 AS rule_id, CAST("price" AS VARCHAR) AS value, count(*) AS occurrences FROM listings WHERE "price" IS NULL GROUP BY "price"
    UNION ALL SELECT 19 AS rule_id, CAST("currency" AS VARCHAR) AS value, count(*) AS occurrences FROM listings WHERE "currency" IS NOT NULL AND CAST("currency" AS VARCHAR) NOT IN ('USD', 'NVC', 'EUR') GROUP BY "currency"
    UNION ALL SELECT 20 AS rule_id, CAST("id" AS VARCHAR) AS value, count(*) AS occurrences FROM listings WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22) GROUP BY "id"
    UNION ALL SELECT 21 AS rule_id, CAST("title" AS VARCHAR) AS value, count(*) AS occurrences FROM listings WHERE "title" IS NOT NULL AND NOT regexp_matches("title", '^[A-Z]') GROUP BY "title"
    UNION ALL SELECT 22 AS rule_id, CAST("l6" AS VARCHAR) AS value, count(*) AS occurrences FROM listings WHERE "l6" IS NOT NULL GROUP BY "l6"
    UNION ALL SELECT 24 AS rule_id, CAST("created_on" AS VARCHAR) AS value, count(*) AS occurrences FROM listings_landed WHERE "created_on" IS NOT NULL AND NOT regexp_matches("created_on", '^\d{4}-\d{2}-\d{2}$') GROUP BY "created_on"
    UNION ALL SELECT 25 AS rule_id, CAST("end_date" AS VARCHAR) AS value, count(*) AS occurrences FROM listings_landed WHERE "end_date" IS NOT NULL AND NOT (regexp_matches("end_date", '^\d{4}-\d{2}-\d{2}$') OR regexp_matches("end_date", '^\d{2}/\d{2}/\d{4}$')) GROUP BY "end_date"
    UNION ALL SELECT 26 AS rule_id, CAST("id" AS VARCHAR) AS value, count(*) AS occurrences FROM listings_landed WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22) GROUP BY "id"
    UNION ALL SELECT 27 AS rule_id, CAST("id" AS VARCHAR) AS value, count(*) AS occurrences FROM listings_landed WHERE "id" IS NOT NULL GROUP BY "id" HAVING count(*) > 1
    UNION ALL SELECT 28 AS rule_id, CAST("Y2015" AS VARCHAR) AS value, count(*) AS occurrences FROM indicators WHERE "Y2015" IS NULL GROUP BY "Y2015"
    UNION ALL SELECT 29 AS rule_id, CAST("CountryCode" AS VARCHAR) AS value, count(*) AS occurrences FROM indicators WHERE "CountryCode" IS NOT NULL AND NOT (length("CountryCode") BETWEEN 3 AND 3) GROUP BY "CountryCode"
),
r AS (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY occurrences DESC, value ASC NULLS FIRST) AS rn FROM v)
SELECT rule_id, value, occurrences FROM r WHERE rn <= 10
