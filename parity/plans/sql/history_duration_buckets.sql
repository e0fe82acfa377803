-- Distinct history rows by runtime bucket, with the sorted distinct case names.
WITH h AS (SELECT DISTINCT * FROM run_history),
p AS (
    SELECT case_name,
           CAST(regexp_extract(runtime, '^\s*(\d+):(\d{1,2}):(\d{1,2}(\.\d+)?)\s*$', 1) AS DOUBLE) * 3600
         + CAST(regexp_extract(runtime, '^\s*(\d+):(\d{1,2}):(\d{1,2}(\.\d+)?)\s*$', 2) AS DOUBLE) * 60
         + CAST(regexp_extract(runtime, '^\s*(\d+):(\d{1,2}):(\d{1,2}(\.\d+)?)\s*$', 3) AS DOUBLE) AS s
    FROM h WHERE regexp_full_match(runtime, '\s*(\d+):(\d{1,2}):(\d{1,2}(\.\d+)?)\s*')
),
b AS (
    SELECT CASE WHEN s >= 300 THEN '300+' WHEN s >= 120 THEN '120-300' WHEN s >= 45 THEN '45-120' ELSE '0-45' END AS bucket, case_name
    FROM p
),
names(bucket, ord) AS (VALUES ('0-45', 0), ('45-120', 1), ('120-300', 2), ('300+', 3))
SELECT n.bucket, count(b.case_name) AS cases,
       coalesce(list_sort(list_distinct(list(b.case_name))), []) AS case_names
FROM names n LEFT JOIN b ON b.bucket = n.bucket
GROUP BY n.bucket, n.ord ORDER BY n.ord
