-- Landed listings merged by id: latest ingest wins, then the larger file name, then the larger row.
WITH t AS (
    SELECT nullif(trim("id"), '') AS "id",
           nullif(trim("ad_type"), '') AS "ad_type",
           nullif(trim("title"), '') AS "title",
           nullif(trim("property_type"), '') AS "property_type",
           upper(nullif(trim("currency"), '')) AS "currency",
           nullif(trim("price_period"), '') AS "price_period",
           nullif(trim("l1"), '') AS "l1",
           nullif(trim("l2"), '') AS "l2",
           nullif(trim("l3"), '') AS "l3",
           nullif(trim("l4"), '') AS "l4",
           nullif(trim("l5"), '') AS "l5",
           nullif(trim("l6"), '') AS "l6",
           CASE WHEN regexp_full_match(trim("created_on"), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim("created_on") AS DATE) END AS "created_on",
           CASE WHEN regexp_full_match(trim("end_date"), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim("end_date") AS DATE) END AS "end_date",
           TRY_CAST(nullif(trim("rooms"), '') AS INTEGER) AS "rooms",
           TRY_CAST(nullif(trim("bedrooms"), '') AS INTEGER) AS "bedrooms",
           TRY_CAST(nullif(trim("bathrooms"), '') AS INTEGER) AS "bathrooms",
           TRY_CAST(nullif(trim("lat"), '') AS DOUBLE) AS "lat",
           TRY_CAST(nullif(trim("lon"), '') AS DOUBLE) AS "lon",
           TRY_CAST(nullif(trim("price"), '') AS DOUBLE) AS "price",
           TRY_CAST(nullif(trim("surface_total"), '') AS DOUBLE) AS "surface_total",
           TRY_CAST(nullif(trim("surface_covered"), '') AS DOUBLE) AS "surface_covered",
           _file_name, _ingested_at
    FROM listings_landed
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _file_name DESC, "ad_type" DESC NULLS LAST, "title" DESC NULLS LAST, "property_type" DESC NULLS LAST, "currency" DESC NULLS LAST, "price_period" DESC NULLS LAST, "l1" DESC NULLS LAST, "l2" DESC NULLS LAST, "l3" DESC NULLS LAST, "l4" DESC NULLS LAST, "l5" DESC NULLS LAST, "l6" DESC NULLS LAST, "created_on" DESC NULLS LAST, "end_date" DESC NULLS LAST, "rooms" DESC NULLS LAST, "bedrooms" DESC NULLS LAST, "bathrooms" DESC NULLS LAST, "lat" DESC NULLS LAST, "lon" DESC NULLS LAST, "price" DESC NULLS LAST, "surface_total" DESC NULLS LAST, "surface_covered" DESC NULLS LAST) AS _w
    FROM t WHERE id IS NOT NULL
)
SELECT "id", "ad_type", "title", "property_type", "currency", "price_period", "l1", "l2", "l3", "l4", "l5", "l6", "created_on", "end_date", "rooms", "bedrooms", "bathrooms", "lat", "lon", "price", "surface_total", "surface_covered", _ingested_at FROM r WHERE _w = 1
