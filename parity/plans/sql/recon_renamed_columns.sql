-- indicators against indicators_loaded comparing only CountryName, Y2020 and Y2021 under renamed pairs.
WITH s0 AS (
    SELECT CountryCode AS k0, IndicatorCode AS k1, CountryName AS a, Y2020 AS b, Y2021 AS c,
           count(*) OVER (PARTITION BY CountryCode, IndicatorCode) AS _n,
           row_number() OVER (PARTITION BY CountryCode, IndicatorCode ORDER BY CountryName ASC NULLS FIRST, Y2020 ASC NULLS FIRST, Y2021 ASC NULLS FIRST) AS _rn
    FROM indicators
),
t0 AS (
    SELECT countrycode AS k0, indicatorcode AS k1, countryname AS a, y2020 AS b, y2021 AS c,
           count(*) OVER (PARTITION BY countrycode, indicatorcode) AS _n,
           row_number() OVER (PARTITION BY countrycode, indicatorcode ORDER BY countryname ASC NULLS FIRST, y2020 ASC NULLS FIRST, y2021 ASC NULLS FIRST) AS _rn
    FROM indicators_loaded
),
s AS (SELECT * FROM s0 WHERE _rn = 1),
t AS (SELECT * FROM t0 WHERE _rn = 1),
st AS (
    SELECT s._n AS sn, t._n AS tn,
           CASE WHEN t._n IS NULL THEN 'source_only' WHEN s._n IS NULL THEN 'target_only'
                WHEN s.a IS NOT DISTINCT FROM t.a AND s.b IS NOT DISTINCT FROM t.b AND s.c IS NOT DISTINCT FROM t.c THEN 'matched'
                ELSE 'mismatched' END AS status
    FROM s FULL OUTER JOIN t ON s.k0 IS NOT DISTINCT FROM t.k0 AND s.k1 IS NOT DISTINCT FROM t.k1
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
SELECT 5 AS columns_shared, 3 AS columns_compared, 61 AS columns_source_only, 61 AS columns_target_only,
       source_rows, target_rows, source_distinct_keys, target_distinct_keys,
       source_rows - source_distinct_keys AS source_duplicate_rows, target_rows - target_distinct_keys AS target_duplicate_rows,
       rows_matched, rows_mismatched, rows_source_only, rows_target_only,
       rows_mismatched + rows_source_only + rows_target_only = 0 AS passed
FROM c
