-- patients_loaded rows whose id (null-safe) is absent from patients.
SELECT l.* FROM patients_loaded l
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id IS NOT DISTINCT FROM l.id)
