-- Daily suite results by UTC start day; rows stored over a week after their end are late.
WITH h AS (SELECT DISTINCT * FROM run_history),
f AS (SELECT *, stored_at > protocol_end + INTERVAL 7 DAY AS late, CAST(timezone('UTC', protocol_start) AS DATE) AS day FROM h)
SELECT day, count(DISTINCT run_id) FILTER (WHERE NOT late) AS runs, count(*) FILTER (WHERE NOT late) AS cases,
       count(*) FILTER (WHERE NOT late AND test_result IS DISTINCT FROM 'Passed') AS failed,
       count(*) FILTER (WHERE late) AS late_cases
FROM f GROUP BY day
