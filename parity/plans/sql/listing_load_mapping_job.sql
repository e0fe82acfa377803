-- Landed listings typed by LST_L2W against listings on id.
WITH src AS (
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
           TRY_CAST(nullif(trim("surface_covered"), '') AS DOUBLE) AS "surface_covered"
    FROM listings_landed WHERE id IS NOT NULL
),
tgt AS (
    SELECT "id", "ad_type", "title", "property_type", "currency", "price_period", "l1", "l2", "l3", "l4", "l5", "l6", "created_on", "end_date", "rooms", "bedrooms", "bathrooms", "lat", "lon", "price", "surface_total", "surface_covered" FROM listings
),
s0 AS (SELECT *, count(*) OVER (PARTITION BY "id") AS _n, row_number() OVER (PARTITION BY "id" ORDER BY "ad_type" ASC NULLS FIRST, "title" ASC NULLS FIRST, "property_type" ASC NULLS FIRST, "currency" ASC NULLS FIRST, "price_period" ASC NULLS FIRST, "l1" ASC NULLS FIRST, "l2" ASC NULLS FIRST, "l3" ASC NULLS FIRST, "l4" ASC NULLS FIRST, "l5" ASC NULLS FIRST, "l6" ASC NULLS FIRST, "created_on" ASC NULLS FIRST, "end_date" ASC NULLS FIRST, "rooms" ASC NULLS FIRST, "bedrooms" ASC NULLS FIRST, "bathrooms" ASC NULLS FIRST, "lat" ASC NULLS FIRST, "lon" ASC NULLS FIRST, "price" ASC NULLS FIRST, "surface_total" ASC NULLS FIRST, "surface_covered" ASC NULLS FIRST) AS _rn FROM src),
t0 AS (SELECT *, count(*) OVER (PARTITION BY "id") AS _n, row_number() OVER (PARTITION BY "id" ORDER BY "ad_type" ASC NULLS FIRST, "title" ASC NULLS FIRST, "property_type" ASC NULLS FIRST, "currency" ASC NULLS FIRST, "price_period" ASC NULLS FIRST, "l1" ASC NULLS FIRST, "l2" ASC NULLS FIRST, "l3" ASC NULLS FIRST, "l4" ASC NULLS FIRST, "l5" ASC NULLS FIRST, "l6" ASC NULLS FIRST, "created_on" ASC NULLS FIRST, "end_date" ASC NULLS FIRST, "rooms" ASC NULLS FIRST, "bedrooms" ASC NULLS FIRST, "bathrooms" ASC NULLS FIRST, "lat" ASC NULLS FIRST, "lon" ASC NULLS FIRST, "price" ASC NULLS FIRST, "surface_total" ASC NULLS FIRST, "surface_covered" ASC NULLS FIRST) AS _rn FROM tgt),
s AS (SELECT * FROM s0 WHERE _rn = 1),
t AS (SELECT * FROM t0 WHERE _rn = 1),
st AS (
    SELECT s._n AS sn, t._n AS tn,
           CASE WHEN t._n IS NULL THEN 'source_only' WHEN s._n IS NULL THEN 'target_only'
                WHEN (s."ad_type" IS NOT DISTINCT FROM t."ad_type") AND (s."title" IS NOT DISTINCT FROM t."title") AND (s."property_type" IS NOT DISTINCT FROM t."property_type") AND (s."currency" IS NOT DISTINCT FROM t."currency") AND (s."price_period" IS NOT DISTINCT FROM t."price_period") AND (s."l1" IS NOT DISTINCT FROM t."l1") AND (s."l2" IS NOT DISTINCT FROM t."l2") AND (s."l3" IS NOT DISTINCT FROM t."l3") AND (s."l4" IS NOT DISTINCT FROM t."l4") AND (s."l5" IS NOT DISTINCT FROM t."l5") AND (s."l6" IS NOT DISTINCT FROM t."l6") AND (s."created_on" IS NOT DISTINCT FROM t."created_on") AND (s."end_date" IS NOT DISTINCT FROM t."end_date") AND (s."rooms" IS NOT DISTINCT FROM t."rooms") AND (s."bedrooms" IS NOT DISTINCT FROM t."bedrooms") AND (s."bathrooms" IS NOT DISTINCT FROM t."bathrooms") AND (s."lat" IS NOT DISTINCT FROM t."lat") AND (s."lon" IS NOT DISTINCT FROM t."lon") AND (s."price" IS NOT DISTINCT FROM t."price") AND (s."surface_total" IS NOT DISTINCT FROM t."surface_total") AND (s."surface_covered" IS NOT DISTINCT FROM t."surface_covered") THEN 'matched' ELSE 'mismatched' END AS status
    FROM s FULL OUTER JOIN t ON s."id" IS NOT DISTINCT FROM t."id"
),
c AS (
    SELECT CAST(coalesce(sum(sn), 0) AS BIGINT) AS source_rows, CAST(coalesce(sum(tn), 0) AS BIGINT) AS target_rows,
           count(sn) AS source_distinct_keys, count(tn) AS target_distinct_keys,
           count(*) FILTER (WHERE status = 'matched') AS rows_matched,
           count(*) FILTER (WHERE status = 'mismatched') AS rows_mismatched,
           count(*) FILTER (WHERE status = 'source_only') AS rows_source_only,
           count(*) FILTER (WHERE status = 'target_only') AS rows_target_only
    FROM st
)
SELECT 22 AS columns_shared, 21 AS columns_compared, 0 AS columns_source_only, 0 AS columns_target_only,
       source_rows, target_rows, source_distinct_keys, target_distinct_keys,
       source_rows - source_distinct_keys AS source_duplicate_rows, target_rows - target_distinct_keys AS target_duplicate_rows,
       rows_matched, rows_mismatched, rows_source_only, rows_target_only,
       rows_mismatched + rows_source_only + rows_target_only = 0 AS passed
FROM c
