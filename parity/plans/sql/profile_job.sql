-- Exact whole-table column profile of listings.
SELECT column_name, data_type, row_count, null_count, distinct_count, min_value, max_value, mean, stddev, q1, median, q3
FROM (
    SELECT 0 AS ord, 'id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("id") AS null_count,
           count(DISTINCT "id") AS distinct_count, CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 1 AS ord, 'ad_type' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("ad_type") AS null_count,
           count(DISTINCT "ad_type") AS distinct_count, CAST(min("ad_type") AS VARCHAR) AS min_value, CAST(max("ad_type") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 2 AS ord, 'title' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("title") AS null_count,
           count(DISTINCT "title") AS distinct_count, CAST(min("title") AS VARCHAR) AS min_value, CAST(max("title") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 3 AS ord, 'property_type' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("property_type") AS null_count,
           count(DISTINCT "property_type") AS distinct_count, CAST(min("property_type") AS VARCHAR) AS min_value, CAST(max("property_type") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 4 AS ord, 'currency' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("currency") AS null_count,
           count(DISTINCT "currency") AS distinct_count, CAST(min("currency") AS VARCHAR) AS min_value, CAST(max("currency") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 5 AS ord, 'price_period' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("price_period") AS null_count,
           count(DISTINCT "price_period") AS distinct_count, CAST(min("price_period") AS VARCHAR) AS min_value, CAST(max("price_period") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 6 AS ord, 'l1' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("l1") AS null_count,
           count(DISTINCT "l1") AS distinct_count, CAST(min("l1") AS VARCHAR) AS min_value, CAST(max("l1") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 7 AS ord, 'l2' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("l2") AS null_count,
           count(DISTINCT "l2") AS distinct_count, CAST(min("l2") AS VARCHAR) AS min_value, CAST(max("l2") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 8 AS ord, 'l3' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("l3") AS null_count,
           count(DISTINCT "l3") AS distinct_count, CAST(min("l3") AS VARCHAR) AS min_value, CAST(max("l3") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 9 AS ord, 'l4' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("l4") AS null_count,
           count(DISTINCT "l4") AS distinct_count, CAST(min("l4") AS VARCHAR) AS min_value, CAST(max("l4") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 10 AS ord, 'l5' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("l5") AS null_count,
           count(DISTINCT "l5") AS distinct_count, CAST(min("l5") AS VARCHAR) AS min_value, CAST(max("l5") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 11 AS ord, 'l6' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("l6") AS null_count,
           count(DISTINCT "l6") AS distinct_count, CAST(min("l6") AS VARCHAR) AS min_value, CAST(max("l6") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 12 AS ord, 'created_on' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count("created_on") AS null_count,
           count(DISTINCT "created_on") AS distinct_count, CAST(min("created_on") AS VARCHAR) AS min_value, CAST(max("created_on") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 13 AS ord, 'end_date' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count("end_date") AS null_count,
           count(DISTINCT "end_date") AS distinct_count, CAST(min("end_date") AS VARCHAR) AS min_value, CAST(max("end_date") AS VARCHAR) AS max_value,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
           NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
    FROM listings
    UNION ALL SELECT 14 AS ord, 'rooms' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count("rooms") AS null_count,
           count(DISTINCT "rooms") AS distinct_count, CAST(min("rooms") AS VARCHAR) AS min_value, CAST(max("rooms") AS VARCHAR) AS max_value,
           avg("rooms"::DOUBLE) AS mean, stddev_samp("rooms"::DOUBLE) AS stddev,
           list_sort(list("rooms"::DOUBLE) FILTER (WHERE "rooms" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("rooms")) AS BIGINT))] AS q1, list_sort(list("rooms"::DOUBLE) FILTER (WHERE "rooms" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("rooms")) AS BIGINT))] AS median, list_sort(list("rooms"::DOUBLE) FILTER (WHERE "rooms" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("rooms")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 15 AS ord, 'bedrooms' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count("bedrooms") AS null_count,
           count(DISTINCT "bedrooms") AS distinct_count, CAST(min("bedrooms") AS VARCHAR) AS min_value, CAST(max("bedrooms") AS VARCHAR) AS max_value,
           avg("bedrooms"::DOUBLE) AS mean, stddev_samp("bedrooms"::DOUBLE) AS stddev,
           list_sort(list("bedrooms"::DOUBLE) FILTER (WHERE "bedrooms" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("bedrooms")) AS BIGINT))] AS q1, list_sort(list("bedrooms"::DOUBLE) FILTER (WHERE "bedrooms" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("bedrooms")) AS BIGINT))] AS median, list_sort(list("bedrooms"::DOUBLE) FILTER (WHERE "bedrooms" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("bedrooms")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 16 AS ord, 'bathrooms' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count("bathrooms") AS null_count,
           count(DISTINCT "bathrooms") AS distinct_count, CAST(min("bathrooms") AS VARCHAR) AS min_value, CAST(max("bathrooms") AS VARCHAR) AS max_value,
           avg("bathrooms"::DOUBLE) AS mean, stddev_samp("bathrooms"::DOUBLE) AS stddev,
           list_sort(list("bathrooms"::DOUBLE) FILTER (WHERE "bathrooms" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("bathrooms")) AS BIGINT))] AS q1, list_sort(list("bathrooms"::DOUBLE) FILTER (WHERE "bathrooms" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("bathrooms")) AS BIGINT))] AS median, list_sort(list("bathrooms"::DOUBLE) FILTER (WHERE "bathrooms" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("bathrooms")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 17 AS ord, 'lat' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count("lat") AS null_count,
           count(DISTINCT CASE WHEN "lat" = 0 THEN 0.0 ELSE "lat" END) AS distinct_count, CAST(min("lat") AS VARCHAR) AS min_value, CAST(max("lat") AS VARCHAR) AS max_value,
           avg("lat"::DOUBLE) AS mean, stddev_samp("lat"::DOUBLE) AS stddev,
           list_sort(list("lat"::DOUBLE) FILTER (WHERE "lat" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("lat")) AS BIGINT))] AS q1, list_sort(list("lat"::DOUBLE) FILTER (WHERE "lat" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("lat")) AS BIGINT))] AS median, list_sort(list("lat"::DOUBLE) FILTER (WHERE "lat" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("lat")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 18 AS ord, 'lon' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count("lon") AS null_count,
           count(DISTINCT CASE WHEN "lon" = 0 THEN 0.0 ELSE "lon" END) AS distinct_count, CAST(min("lon") AS VARCHAR) AS min_value, CAST(max("lon") AS VARCHAR) AS max_value,
           avg("lon"::DOUBLE) AS mean, stddev_samp("lon"::DOUBLE) AS stddev,
           list_sort(list("lon"::DOUBLE) FILTER (WHERE "lon" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("lon")) AS BIGINT))] AS q1, list_sort(list("lon"::DOUBLE) FILTER (WHERE "lon" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("lon")) AS BIGINT))] AS median, list_sort(list("lon"::DOUBLE) FILTER (WHERE "lon" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("lon")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 19 AS ord, 'price' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count("price") AS null_count,
           count(DISTINCT CASE WHEN "price" = 0 THEN 0.0 ELSE "price" END) AS distinct_count, CAST(min("price") AS VARCHAR) AS min_value, CAST(max("price") AS VARCHAR) AS max_value,
           avg("price"::DOUBLE) AS mean, stddev_samp("price"::DOUBLE) AS stddev,
           list_sort(list("price"::DOUBLE) FILTER (WHERE "price" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("price")) AS BIGINT))] AS q1, list_sort(list("price"::DOUBLE) FILTER (WHERE "price" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("price")) AS BIGINT))] AS median, list_sort(list("price"::DOUBLE) FILTER (WHERE "price" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("price")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 20 AS ord, 'surface_total' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count("surface_total") AS null_count,
           count(DISTINCT CASE WHEN "surface_total" = 0 THEN 0.0 ELSE "surface_total" END) AS distinct_count, CAST(min("surface_total") AS VARCHAR) AS min_value, CAST(max("surface_total") AS VARCHAR) AS max_value,
           avg("surface_total"::DOUBLE) AS mean, stddev_samp("surface_total"::DOUBLE) AS stddev,
           list_sort(list("surface_total"::DOUBLE) FILTER (WHERE "surface_total" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("surface_total")) AS BIGINT))] AS q1, list_sort(list("surface_total"::DOUBLE) FILTER (WHERE "surface_total" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("surface_total")) AS BIGINT))] AS median, list_sort(list("surface_total"::DOUBLE) FILTER (WHERE "surface_total" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("surface_total")) AS BIGINT))] AS q3
    FROM listings
    UNION ALL SELECT 21 AS ord, 'surface_covered' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count("surface_covered") AS null_count,
           count(DISTINCT CASE WHEN "surface_covered" = 0 THEN 0.0 ELSE "surface_covered" END) AS distinct_count, CAST(min("surface_covered") AS VARCHAR) AS min_value, CAST(max("surface_covered") AS VARCHAR) AS max_value,
           avg("surface_covered"::DOUBLE) AS mean, stddev_samp("surface_covered"::DOUBLE) AS stddev,
           list_sort(list("surface_covered"::DOUBLE) FILTER (WHERE "surface_covered" IS NOT NULL))[greatest(1, CAST(ceil(0.25 * count("surface_covered")) AS BIGINT))] AS q1, list_sort(list("surface_covered"::DOUBLE) FILTER (WHERE "surface_covered" IS NOT NULL))[greatest(1, CAST(ceil(0.5 * count("surface_covered")) AS BIGINT))] AS median, list_sort(list("surface_covered"::DOUBLE) FILTER (WHERE "surface_covered" IS NOT NULL))[greatest(1, CAST(ceil(0.75 * count("surface_covered")) AS BIGINT))] AS q3
    FROM listings
)
