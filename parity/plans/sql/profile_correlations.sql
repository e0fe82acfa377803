-- Pearson correlation of every pair of listing numeric columns over rows where both are non-NULL.
WITH p AS (
    SELECT 'rooms' AS column_name_a, 'bedrooms' AS column_name_b, count(*) AS pairs, corr(CAST(bedrooms AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(bedrooms AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND bedrooms IS NOT NULL
    UNION ALL SELECT 'rooms' AS column_name_a, 'bathrooms' AS column_name_b, count(*) AS pairs, corr(CAST(bathrooms AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(bathrooms AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND bathrooms IS NOT NULL
    UNION ALL SELECT 'rooms' AS column_name_a, 'price' AS column_name_b, count(*) AS pairs, corr(CAST(price AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(price AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND price IS NOT NULL
    UNION ALL SELECT 'rooms' AS column_name_a, 'surface_total' AS column_name_b, count(*) AS pairs, corr(CAST(surface_total AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(surface_total AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND surface_total IS NOT NULL
    UNION ALL SELECT 'rooms' AS column_name_a, 'surface_covered' AS column_name_b, count(*) AS pairs, corr(CAST(surface_covered AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(surface_covered AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND surface_covered IS NOT NULL
    UNION ALL SELECT 'rooms' AS column_name_a, 'lat' AS column_name_b, count(*) AS pairs, corr(CAST(lat AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(lat AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND lat IS NOT NULL
    UNION ALL SELECT 'rooms' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(rooms AS DOUBLE)) AS r, var_samp(CAST(rooms AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE rooms IS NOT NULL AND lon IS NOT NULL
    UNION ALL SELECT 'bedrooms' AS column_name_a, 'bathrooms' AS column_name_b, count(*) AS pairs, corr(CAST(bathrooms AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS r, var_samp(CAST(bedrooms AS DOUBLE)) AS va, var_samp(CAST(bathrooms AS DOUBLE)) AS vb FROM listings WHERE bedrooms IS NOT NULL AND bathrooms IS NOT NULL
    UNION ALL SELECT 'bedrooms' AS column_name_a, 'price' AS column_name_b, count(*) AS pairs, corr(CAST(price AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS r, var_samp(CAST(bedrooms AS DOUBLE)) AS va, var_samp(CAST(price AS DOUBLE)) AS vb FROM listings WHERE bedrooms IS NOT NULL AND price IS NOT NULL
    UNION ALL SELECT 'bedrooms' AS column_name_a, 'surface_total' AS column_name_b, count(*) AS pairs, corr(CAST(surface_total AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS r, var_samp(CAST(bedrooms AS DOUBLE)) AS va, var_samp(CAST(surface_total AS DOUBLE)) AS vb FROM listings WHERE bedrooms IS NOT NULL AND surface_total IS NOT NULL
    UNION ALL SELECT 'bedrooms' AS column_name_a, 'surface_covered' AS column_name_b, count(*) AS pairs, corr(CAST(surface_covered AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS r, var_samp(CAST(bedrooms AS DOUBLE)) AS va, var_samp(CAST(surface_covered AS DOUBLE)) AS vb FROM listings WHERE bedrooms IS NOT NULL AND surface_covered IS NOT NULL
    UNION ALL SELECT 'bedrooms' AS column_name_a, 'lat' AS column_name_b, count(*) AS pairs, corr(CAST(lat AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS r, var_samp(CAST(bedrooms AS DOUBLE)) AS va, var_samp(CAST(lat AS DOUBLE)) AS vb FROM listings WHERE bedrooms IS NOT NULL AND lat IS NOT NULL
    UNION ALL SELECT 'bedrooms' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS r, var_samp(CAST(bedrooms AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE bedrooms IS NOT NULL AND lon IS NOT NULL
    UNION ALL SELECT 'bathrooms' AS column_name_a, 'price' AS column_name_b, count(*) AS pairs, corr(CAST(price AS DOUBLE), CAST(bathrooms AS DOUBLE)) AS r, var_samp(CAST(bathrooms AS DOUBLE)) AS va, var_samp(CAST(price AS DOUBLE)) AS vb FROM listings WHERE bathrooms IS NOT NULL AND price IS NOT NULL
    UNION ALL SELECT 'bathrooms' AS column_name_a, 'surface_total' AS column_name_b, count(*) AS pairs, corr(CAST(surface_total AS DOUBLE), CAST(bathrooms AS DOUBLE)) AS r, var_samp(CAST(bathrooms AS DOUBLE)) AS va, var_samp(CAST(surface_total AS DOUBLE)) AS vb FROM listings WHERE bathrooms IS NOT NULL AND surface_total IS NOT NULL
    UNION ALL SELECT 'bathrooms' AS column_name_a, 'surface_covered' AS column_name_b, count(*) AS pairs, corr(CAST(surface_covered AS DOUBLE), CAST(bathrooms AS DOUBLE)) AS r, var_samp(CAST(bathrooms AS DOUBLE)) AS va, var_samp(CAST(surface_covered AS DOUBLE)) AS vb FROM listings WHERE bathrooms IS NOT NULL AND surface_covered IS NOT NULL
    UNION ALL SELECT 'bathrooms' AS column_name_a, 'lat' AS column_name_b, count(*) AS pairs, corr(CAST(lat AS DOUBLE), CAST(bathrooms AS DOUBLE)) AS r, var_samp(CAST(bathrooms AS DOUBLE)) AS va, var_samp(CAST(lat AS DOUBLE)) AS vb FROM listings WHERE bathrooms IS NOT NULL AND lat IS NOT NULL
    UNION ALL SELECT 'bathrooms' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(bathrooms AS DOUBLE)) AS r, var_samp(CAST(bathrooms AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE bathrooms IS NOT NULL AND lon IS NOT NULL
    UNION ALL SELECT 'price' AS column_name_a, 'surface_total' AS column_name_b, count(*) AS pairs, corr(CAST(surface_total AS DOUBLE), CAST(price AS DOUBLE)) AS r, var_samp(CAST(price AS DOUBLE)) AS va, var_samp(CAST(surface_total AS DOUBLE)) AS vb FROM listings WHERE price IS NOT NULL AND surface_total IS NOT NULL
    UNION ALL SELECT 'price' AS column_name_a, 'surface_covered' AS column_name_b, count(*) AS pairs, corr(CAST(surface_covered AS DOUBLE), CAST(price AS DOUBLE)) AS r, var_samp(CAST(price AS DOUBLE)) AS va, var_samp(CAST(surface_covered AS DOUBLE)) AS vb FROM listings WHERE price IS NOT NULL AND surface_covered IS NOT NULL
    UNION ALL SELECT 'price' AS column_name_a, 'lat' AS column_name_b, count(*) AS pairs, corr(CAST(lat AS DOUBLE), CAST(price AS DOUBLE)) AS r, var_samp(CAST(price AS DOUBLE)) AS va, var_samp(CAST(lat AS DOUBLE)) AS vb FROM listings WHERE price IS NOT NULL AND lat IS NOT NULL
    UNION ALL SELECT 'price' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(price AS DOUBLE)) AS r, var_samp(CAST(price AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE price IS NOT NULL AND lon IS NOT NULL
    UNION ALL SELECT 'surface_total' AS column_name_a, 'surface_covered' AS column_name_b, count(*) AS pairs, corr(CAST(surface_covered AS DOUBLE), CAST(surface_total AS DOUBLE)) AS r, var_samp(CAST(surface_total AS DOUBLE)) AS va, var_samp(CAST(surface_covered AS DOUBLE)) AS vb FROM listings WHERE surface_total IS NOT NULL AND surface_covered IS NOT NULL
    UNION ALL SELECT 'surface_total' AS column_name_a, 'lat' AS column_name_b, count(*) AS pairs, corr(CAST(lat AS DOUBLE), CAST(surface_total AS DOUBLE)) AS r, var_samp(CAST(surface_total AS DOUBLE)) AS va, var_samp(CAST(lat AS DOUBLE)) AS vb FROM listings WHERE surface_total IS NOT NULL AND lat IS NOT NULL
    UNION ALL SELECT 'surface_total' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(surface_total AS DOUBLE)) AS r, var_samp(CAST(surface_total AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE surface_total IS NOT NULL AND lon IS NOT NULL
    UNION ALL SELECT 'surface_covered' AS column_name_a, 'lat' AS column_name_b, count(*) AS pairs, corr(CAST(lat AS DOUBLE), CAST(surface_covered AS DOUBLE)) AS r, var_samp(CAST(surface_covered AS DOUBLE)) AS va, var_samp(CAST(lat AS DOUBLE)) AS vb FROM listings WHERE surface_covered IS NOT NULL AND lat IS NOT NULL
    UNION ALL SELECT 'surface_covered' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(surface_covered AS DOUBLE)) AS r, var_samp(CAST(surface_covered AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE surface_covered IS NOT NULL AND lon IS NOT NULL
    UNION ALL SELECT 'lat' AS column_name_a, 'lon' AS column_name_b, count(*) AS pairs, corr(CAST(lon AS DOUBLE), CAST(lat AS DOUBLE)) AS r, var_samp(CAST(lat AS DOUBLE)) AS va, var_samp(CAST(lon AS DOUBLE)) AS vb FROM listings WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT column_name_a AS column_a, column_name_b AS column_b, pairs,
       CASE WHEN pairs >= 2 AND va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, r)) END AS correlation
FROM p
