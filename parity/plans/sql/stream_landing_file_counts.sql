-- Per landed file: rows, missing ids, rows with a value failing its declared type, ingest span.
SELECT _file_name, count(*) AS rows,
       count(*) FILTER (WHERE nullif(trim(id), '') IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE (nullif(trim("created_on"), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim("created_on"), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim("created_on") AS DATE) END) IS NULL) OR (nullif(trim("end_date"), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim("end_date"), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim("end_date") AS DATE) END) IS NULL) OR (nullif(trim("rooms"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("rooms"), '') AS INTEGER)) IS NULL) OR (nullif(trim("bedrooms"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("bedrooms"), '') AS INTEGER)) IS NULL) OR (nullif(trim("bathrooms"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("bathrooms"), '') AS INTEGER)) IS NULL) OR (nullif(trim("lat"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("lat"), '') AS DOUBLE)) IS NULL) OR (nullif(trim("lon"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("lon"), '') AS DOUBLE)) IS NULL) OR (nullif(trim("price"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("price"), '') AS DOUBLE)) IS NULL) OR (nullif(trim("surface_total"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("surface_total"), '') AS DOUBLE)) IS NULL) OR (nullif(trim("surface_covered"), '') IS NOT NULL AND (TRY_CAST(nullif(trim("surface_covered"), '') AS DOUBLE)) IS NULL)) AS unparseable_rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM listings_landed GROUP BY _file_name
