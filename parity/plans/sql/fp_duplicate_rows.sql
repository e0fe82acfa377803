-- Rows minus distinct whole rows, per side.
SELECT 'source' AS side, (SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS duplicate_rows
UNION ALL SELECT 'target' AS side, (SELECT count(*) FROM patients_loaded) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients_loaded)) AS duplicate_rows
