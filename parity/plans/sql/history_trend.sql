-- The latest forty runs by start time, then run id, descending.
WITH r AS (
    SELECT run_id, max(protocol_start) AS protocol_start, count(*) AS total,
           count(*) FILTER (WHERE test_result = 'Passed') AS passed
    FROM (SELECT DISTINCT * FROM run_history)
    GROUP BY run_id
)
SELECT run_id, protocol_start, total, total - passed AS failed, passed
FROM r ORDER BY protocol_start DESC NULLS LAST, run_id DESC LIMIT 40
