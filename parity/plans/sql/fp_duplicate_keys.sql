-- patients ids found in two or more rows.
SELECT id, count(*) AS occurrences FROM patients GROUP BY id HAVING count(*) > 1
