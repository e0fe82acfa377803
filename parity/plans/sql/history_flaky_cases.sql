-- Cases whose result changes between consecutive runs (by start, then run id).
WITH h AS (SELECT DISTINCT * FROM run_history),
o AS (
    SELECT case_name, test_result,
           lag(test_result) OVER (PARTITION BY case_name ORDER BY protocol_start ASC NULLS FIRST, run_id) AS prev,
           row_number() OVER (PARTITION BY case_name ORDER BY protocol_start DESC NULLS LAST, run_id DESC) AS from_end
    FROM h
)
SELECT case_name, count(*) AS runs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM test_result) AS flips,
       max(CASE WHEN from_end = 1 THEN test_result END) AS last_result
FROM o GROUP BY case_name
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM test_result) > 0
