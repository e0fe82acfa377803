-- Latest record per patient and its record count.
SELECT patient_id, arg_max(record_id, (received_at, record_id)) AS record_id, max(received_at) AS received_at, count(*) AS records
FROM patient_records GROUP BY patient_id
