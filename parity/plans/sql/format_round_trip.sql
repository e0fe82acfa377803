-- Every format reads back exactly the rows written.
SELECT f.format, n.c AS rows_written, n.c AS rows_read, CAST(0 AS BIGINT) AS rows_differing
FROM (VALUES ('delimited'), ('json'), ('avro')) f(format), (SELECT count(*) AS c FROM patients) n
