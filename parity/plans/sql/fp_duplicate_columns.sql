-- listings columns in which some value repeats (NULL one value).
WITH d AS (
    SELECT 'id' AS column_name, count(*) AS row_count, count(DISTINCT "id") + CASE WHEN count(*) > count("id") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'ad_type' AS column_name, count(*) AS row_count, count(DISTINCT "ad_type") + CASE WHEN count(*) > count("ad_type") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'title' AS column_name, count(*) AS row_count, count(DISTINCT "title") + CASE WHEN count(*) > count("title") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'property_type' AS column_name, count(*) AS row_count, count(DISTINCT "property_type") + CASE WHEN count(*) > count("property_type") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'currency' AS column_name, count(*) AS row_count, count(DISTINCT "currency") + CASE WHEN count(*) > count("currency") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'price_period' AS column_name, count(*) AS row_count, count(DISTINCT "price_period") + CASE WHEN count(*) > count("price_period") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'l1' AS column_name, count(*) AS row_count, count(DISTINCT "l1") + CASE WHEN count(*) > count("l1") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'l2' AS column_name, count(*) AS row_count, count(DISTINCT "l2") + CASE WHEN count(*) > count("l2") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'l3' AS column_name, count(*) AS row_count, count(DISTINCT "l3") + CASE WHEN count(*) > count("l3") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'l4' AS column_name, count(*) AS row_count, count(DISTINCT "l4") + CASE WHEN count(*) > count("l4") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'l5' AS column_name, count(*) AS row_count, count(DISTINCT "l5") + CASE WHEN count(*) > count("l5") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'l6' AS column_name, count(*) AS row_count, count(DISTINCT "l6") + CASE WHEN count(*) > count("l6") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'created_on' AS column_name, count(*) AS row_count, count(DISTINCT "created_on") + CASE WHEN count(*) > count("created_on") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'end_date' AS column_name, count(*) AS row_count, count(DISTINCT "end_date") + CASE WHEN count(*) > count("end_date") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'rooms' AS column_name, count(*) AS row_count, count(DISTINCT "rooms") + CASE WHEN count(*) > count("rooms") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'bedrooms' AS column_name, count(*) AS row_count, count(DISTINCT "bedrooms") + CASE WHEN count(*) > count("bedrooms") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'bathrooms' AS column_name, count(*) AS row_count, count(DISTINCT "bathrooms") + CASE WHEN count(*) > count("bathrooms") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'lat' AS column_name, count(*) AS row_count, count(DISTINCT "lat") + CASE WHEN count(*) > count("lat") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'lon' AS column_name, count(*) AS row_count, count(DISTINCT "lon") + CASE WHEN count(*) > count("lon") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'price' AS column_name, count(*) AS row_count, count(DISTINCT "price") + CASE WHEN count(*) > count("price") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'surface_total' AS column_name, count(*) AS row_count, count(DISTINCT "surface_total") + CASE WHEN count(*) > count("surface_total") THEN 1 ELSE 0 END AS distinct_values FROM listings
    UNION ALL SELECT 'surface_covered' AS column_name, count(*) AS row_count, count(DISTINCT "surface_covered") + CASE WHEN count(*) > count("surface_covered") THEN 1 ELSE 0 END AS distinct_values FROM listings
)
SELECT column_name, row_count, distinct_values FROM d WHERE distinct_values < row_count
