-- patient_records with the name struct expanded and the address, line and telecom arrays exploded.
WITH a AS (
    SELECT r.*, u.addr
    FROM patient_records r
    LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(r.addresses) > 0 THEN r.addresses ELSE [NULL] END) AS addr) u ON true
),
l AS (
    SELECT a.*, u.line
    FROM a
    LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(a.addr.line) > 0 THEN a.addr.line ELSE [NULL] END) AS line) u ON true
),
t AS (
    SELECT l.*, u.tel
    FROM l
    LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(l.telecom) > 0 THEN l.telecom ELSE [NULL] END) AS tel) u ON true
)
SELECT record_id, patient_id, name.prefix AS name_prefix, name.given AS name_given, name.family AS name_family,
       addr.use AS addresses_use, line AS addresses_line, addr.city AS addresses_city, addr.postal_code AS addresses_postal_code,
       tel AS telecom, identifiers, received_at
FROM t
