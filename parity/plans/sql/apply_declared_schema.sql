-- Landed listing text typed under the declared target types, every row kept.
SELECT nullif(trim("id"), '') AS "id",
       nullif(trim("ad_type"), '') AS "ad_type",
       nullif(trim("title"), '') AS "title",
       nullif(trim("property_type"), '') AS "property_type",
       nullif(trim("currency"), '') AS "currency",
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
