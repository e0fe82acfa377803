-- Top values of category columns and ten-bin histograms of numeric columns of listings.
WITH c AS (SELECT column_name, bucket, count(*) AS frequency FROM (SELECT 'property_type' AS column_name, CAST(property_type AS VARCHAR) AS bucket FROM listings UNION ALL SELECT 'currency' AS column_name, CAST(currency AS VARCHAR) AS bucket FROM listings UNION ALL SELECT 'l1' AS column_name, CAST(l1 AS VARCHAR) AS bucket FROM listings UNION ALL SELECT 'l2' AS column_name, CAST(l2 AS VARCHAR) AS bucket FROM listings) WHERE bucket IS NOT NULL GROUP BY ALL),
top AS (
    SELECT column_name, bucket, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper, frequency FROM (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, bucket ASC) AS rn FROM c
    ) WHERE rn <= 10
),
n AS (SELECT * FROM (SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM listings UNION ALL SELECT 'rooms' AS column_name, CAST(rooms AS DOUBLE) AS v FROM listings UNION ALL SELECT 'surface_total' AS column_name, CAST(surface_total AS DOUBLE) AS v FROM listings) WHERE v IS NOT NULL AND NOT isnan(v)),
e AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM n GROUP BY column_name),
b AS (
    SELECT n.column_name,
           CASE WHEN e.hi = e.lo THEN 1 ELSE least(greatest(CAST(floor((n.v - e.lo) / ((e.hi - e.lo) / 10)) AS INTEGER) + 1, 1), 10) END AS b
    FROM n JOIN e USING (column_name)
),
g AS (SELECT e.column_name, e.lo, e.hi, r.b FROM e, range(1, 11) r(b)),
h AS (
    SELECT g.column_name, printf('bin%02d', g.b) AS bucket, g.lo + (g.b - 1) * ((g.hi - g.lo) / 10) AS lower,
           CASE WHEN g.b = 10 THEN g.hi ELSE g.lo + g.b * ((g.hi - g.lo) / 10) END AS upper,
           (SELECT count(*) FROM b WHERE b.column_name = g.column_name AND b.b = g.b) AS frequency
    FROM g
)
SELECT * FROM top UNION ALL SELECT * FROM h
