-- Distinct history rows counted per check type and result.
SELECT check_type, test_result, count(*) AS cases
FROM (SELECT DISTINCT * FROM run_history)
GROUP BY check_type, test_result
