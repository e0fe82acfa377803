-- Total, passed and failed cases per run over distinct history rows.
SELECT run_id, count(*) AS total,
       count(*) FILTER (WHERE test_result = 'Passed') AS passed,
       count(*) - count(*) FILTER (WHERE test_result = 'Passed') AS failed
FROM (SELECT DISTINCT * FROM run_history)
GROUP BY run_id
