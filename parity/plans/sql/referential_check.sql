-- patient_records whose patient_id matches no patients id.
SELECT r.record_id, r.patient_id, r.received_at FROM patient_records r
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = r.patient_id)
