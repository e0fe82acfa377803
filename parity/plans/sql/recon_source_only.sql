-- patients rows whose id (null-safe) is absent from patients_loaded.
SELECT p.* FROM patients p
WHERE NOT EXISTS (SELECT 1 FROM patients_loaded l WHERE l.id IS NOT DISTINCT FROM p.id)
