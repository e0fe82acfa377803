-- Content counters of indicators against indicators_loaded on (CountryCode, IndicatorCode).
WITH s0 AS (
    SELECT *, count(*) OVER (PARTITION BY "CountryCode", "IndicatorCode") AS _n,
           row_number() OVER (PARTITION BY "CountryCode", "IndicatorCode" ORDER BY "CountryName" ASC NULLS FIRST, "IndicatorName" ASC NULLS FIRST, "Y1960" ASC NULLS FIRST, "Y1961" ASC NULLS FIRST, "Y1962" ASC NULLS FIRST, "Y1963" ASC NULLS FIRST, "Y1964" ASC NULLS FIRST, "Y1965" ASC NULLS FIRST, "Y1966" ASC NULLS FIRST, "Y1967" ASC NULLS FIRST, "Y1968" ASC NULLS FIRST, "Y1969" ASC NULLS FIRST, "Y1970" ASC NULLS FIRST, "Y1971" ASC NULLS FIRST, "Y1972" ASC NULLS FIRST, "Y1973" ASC NULLS FIRST, "Y1974" ASC NULLS FIRST, "Y1975" ASC NULLS FIRST, "Y1976" ASC NULLS FIRST, "Y1977" ASC NULLS FIRST, "Y1978" ASC NULLS FIRST, "Y1979" ASC NULLS FIRST, "Y1980" ASC NULLS FIRST, "Y1981" ASC NULLS FIRST, "Y1982" ASC NULLS FIRST, "Y1983" ASC NULLS FIRST, "Y1984" ASC NULLS FIRST, "Y1985" ASC NULLS FIRST, "Y1986" ASC NULLS FIRST, "Y1987" ASC NULLS FIRST, "Y1988" ASC NULLS FIRST, "Y1989" ASC NULLS FIRST, "Y1990" ASC NULLS FIRST, "Y1991" ASC NULLS FIRST, "Y1992" ASC NULLS FIRST, "Y1993" ASC NULLS FIRST, "Y1994" ASC NULLS FIRST, "Y1995" ASC NULLS FIRST, "Y1996" ASC NULLS FIRST, "Y1997" ASC NULLS FIRST, "Y1998" ASC NULLS FIRST, "Y1999" ASC NULLS FIRST, "Y2000" ASC NULLS FIRST, "Y2001" ASC NULLS FIRST, "Y2002" ASC NULLS FIRST, "Y2003" ASC NULLS FIRST, "Y2004" ASC NULLS FIRST, "Y2005" ASC NULLS FIRST, "Y2006" ASC NULLS FIRST, "Y2007" ASC NULLS FIRST, "Y2008" ASC NULLS FIRST, "Y2009" ASC NULLS FIRST, "Y2010" ASC NULLS FIRST, "Y2011" ASC NULLS FIRST, "Y2012" ASC NULLS FIRST, "Y2013" ASC NULLS FIRST, "Y2014" ASC NULLS FIRST, "Y2015" ASC NULLS FIRST, "Y2016" ASC NULLS FIRST, "Y2017" ASC NULLS FIRST, "Y2018" ASC NULLS FIRST, "Y2019" ASC NULLS FIRST, "Y2020" ASC NULLS FIRST, "Y2021" ASC NULLS FIRST) AS _rn
    FROM indicators
),
s AS (SELECT * FROM s0 WHERE _rn = 1),
t0 AS (
    SELECT *, count(*) OVER (PARTITION BY "countrycode", "indicatorcode") AS _n,
           row_number() OVER (PARTITION BY "countrycode", "indicatorcode" ORDER BY "countryname" ASC NULLS FIRST, "indicatorname" ASC NULLS FIRST, "y1960" ASC NULLS FIRST, "y1961" ASC NULLS FIRST, "y1962" ASC NULLS FIRST, "y1963" ASC NULLS FIRST, "y1964" ASC NULLS FIRST, "y1965" ASC NULLS FIRST, "y1966" ASC NULLS FIRST, "y1967" ASC NULLS FIRST, "y1968" ASC NULLS FIRST, "y1969" ASC NULLS FIRST, "y1970" ASC NULLS FIRST, "y1971" ASC NULLS FIRST, "y1972" ASC NULLS FIRST, "y1973" ASC NULLS FIRST, "y1974" ASC NULLS FIRST, "y1975" ASC NULLS FIRST, "y1976" ASC NULLS FIRST, "y1977" ASC NULLS FIRST, "y1978" ASC NULLS FIRST, "y1979" ASC NULLS FIRST, "y1980" ASC NULLS FIRST, "y1981" ASC NULLS FIRST, "y1982" ASC NULLS FIRST, "y1983" ASC NULLS FIRST, "y1984" ASC NULLS FIRST, "y1985" ASC NULLS FIRST, "y1986" ASC NULLS FIRST, "y1987" ASC NULLS FIRST, "y1988" ASC NULLS FIRST, "y1989" ASC NULLS FIRST, "y1990" ASC NULLS FIRST, "y1991" ASC NULLS FIRST, "y1992" ASC NULLS FIRST, "y1993" ASC NULLS FIRST, "y1994" ASC NULLS FIRST, "y1995" ASC NULLS FIRST, "y1996" ASC NULLS FIRST, "y1997" ASC NULLS FIRST, "y1998" ASC NULLS FIRST, "y1999" ASC NULLS FIRST, "y2000" ASC NULLS FIRST, "y2001" ASC NULLS FIRST, "y2002" ASC NULLS FIRST, "y2003" ASC NULLS FIRST, "y2004" ASC NULLS FIRST, "y2005" ASC NULLS FIRST, "y2006" ASC NULLS FIRST, "y2007" ASC NULLS FIRST, "y2008" ASC NULLS FIRST, "y2009" ASC NULLS FIRST, "y2010" ASC NULLS FIRST, "y2011" ASC NULLS FIRST, "y2012" ASC NULLS FIRST, "y2013" ASC NULLS FIRST, "y2014" ASC NULLS FIRST, "y2015" ASC NULLS FIRST, "y2016" ASC NULLS FIRST, "y2017" ASC NULLS FIRST, "y2018" ASC NULLS FIRST, "y2019" ASC NULLS FIRST, "y2020" ASC NULLS FIRST, "y2021" ASC NULLS FIRST) AS _rn
    FROM indicators_loaded
),
t AS (SELECT * FROM t0 WHERE _rn = 1),
j AS (
    SELECT s._n AS sn, t._n AS tn,
           coalesce(s."CountryCode", t."countrycode") AS k0, coalesce(s."IndicatorCode", t."indicatorcode") AS k1,
           (s."CountryName" IS NOT DISTINCT FROM t."countryname") AS m0,
           (s."IndicatorName" IS NOT DISTINCT FROM t."indicatorname") AS m1,
           (s."Y1960" IS NOT DISTINCT FROM t."y1960") AS m2,
           (s."Y1961" IS NOT DISTINCT FROM t."y1961") AS m3,
           (s."Y1962" IS NOT DISTINCT FROM t."y1962") AS m4,
           (s."Y1963" IS NOT DISTINCT FROM t."y1963") AS m5,
           (s."Y1964" IS NOT DISTINCT FROM t."y1964") AS m6,
           (s."Y1965" IS NOT DISTINCT FROM t."y1965") AS m7,
           (s."Y1966" IS NOT DISTINCT FROM t."y1966") AS m8,
           (s."Y1967" IS NOT DISTINCT FROM t."y1967") AS m9,
           (s."Y1968" IS NOT DISTINCT FROM t."y1968") AS m10,
           (s."Y1969" IS NOT DISTINCT FROM t."y1969") AS m11,
           (s."Y1970" IS NOT DISTINCT FROM t."y1970") AS m12,
           (s."Y1971" IS NOT DISTINCT FROM t."y1971") AS m13,
           (s."Y1972" IS NOT DISTINCT FROM t."y1972") AS m14,
           (s."Y1973" IS NOT DISTINCT FROM t."y1973") AS m15,
           (s."Y1974" IS NOT DISTINCT FROM t."y1974") AS m16,
           (s."Y1975" IS NOT DISTINCT FROM t."y1975") AS m17,
           (s."Y1976" IS NOT DISTINCT FROM t."y1976") AS m18,
           (s."Y1977" IS NOT DISTINCT FROM t."y1977") AS m19,
           (s."Y1978" IS NOT DISTINCT FROM t."y1978") AS m20,
           (s."Y1979" IS NOT DISTINCT FROM t."y1979") AS m21,
           (s."Y1980" IS NOT DISTINCT FROM t."y1980") AS m22,
           (s."Y1981" IS NOT DISTINCT FROM t."y1981") AS m23,
           (s."Y1982" IS NOT DISTINCT FROM t."y1982") AS m24,
           (s."Y1983" IS NOT DISTINCT FROM t."y1983") AS m25,
           (s."Y1984" IS NOT DISTINCT FROM t."y1984") AS m26,
           (s."Y1985" IS NOT DISTINCT FROM t."y1985") AS m27,
           (s."Y1986" IS NOT DISTINCT FROM t."y1986") AS m28,
           (s."Y1987" IS NOT DISTINCT FROM t."y1987") AS m29,
           (s."Y1988" IS NOT DISTINCT FROM t."y1988") AS m30,
           (s."Y1989" IS NOT DISTINCT FROM t."y1989") AS m31,
           (s."Y1990" IS NOT DISTINCT FROM t."y1990") AS m32,
           (s."Y1991" IS NOT DISTINCT FROM t."y1991") AS m33,
           (s."Y1992" IS NOT DISTINCT FROM t."y1992") AS m34,
           (s."Y1993" IS NOT DISTINCT FROM t."y1993") AS m35,
           (s."Y1994" IS NOT DISTINCT FROM t."y1994") AS m36,
           (s."Y1995" IS NOT DISTINCT FROM t."y1995") AS m37,
           (s."Y1996" IS NOT DISTINCT FROM t."y1996") AS m38,
           (s."Y1997" IS NOT DISTINCT FROM t."y1997") AS m39,
           (s."Y1998" IS NOT DISTINCT FROM t."y1998") AS m40,
           (s."Y1999" IS NOT DISTINCT FROM t."y1999") AS m41,
           (s."Y2000" IS NOT DISTINCT FROM t."y2000") AS m42,
           (s."Y2001" IS NOT DISTINCT FROM t."y2001") AS m43,
           (s."Y2002" IS NOT DISTINCT FROM t."y2002") AS m44,
           (s."Y2003" IS NOT DISTINCT FROM t."y2003") AS m45,
           (s."Y2004" IS NOT DISTINCT FROM t."y2004") AS m46,
           (s."Y2005" IS NOT DISTINCT FROM t."y2005") AS m47,
           (s."Y2006" IS NOT DISTINCT FROM t."y2006") AS m48,
           (s."Y2007" IS NOT DISTINCT FROM t."y2007") AS m49,
           (s."Y2008" IS NOT DISTINCT FROM t."y2008") AS m50,
           (s."Y2009" IS NOT DISTINCT FROM t."y2009") AS m51,
           (s."Y2010" IS NOT DISTINCT FROM t."y2010") AS m52,
           (s."Y2011" IS NOT DISTINCT FROM t."y2011") AS m53,
           (s."Y2012" IS NOT DISTINCT FROM t."y2012") AS m54,
           (s."Y2013" IS NOT DISTINCT FROM t."y2013") AS m55,
           (s."Y2014" IS NOT DISTINCT FROM t."y2014") AS m56,
           (s."Y2015" IS NOT DISTINCT FROM t."y2015") AS m57,
           (s."Y2016" IS NOT DISTINCT FROM t."y2016") AS m58,
           (s."Y2017" IS NOT DISTINCT FROM t."y2017") AS m59,
           (s."Y2018" IS NOT DISTINCT FROM t."y2018") AS m60,
           (s."Y2019" IS NOT DISTINCT FROM t."y2019") AS m61,
           (s."Y2020" IS NOT DISTINCT FROM t."y2020") AS m62,
           (s."Y2021" IS NOT DISTINCT FROM t."y2021") AS m63
    FROM s FULL OUTER JOIN t ON s."CountryCode" IS NOT DISTINCT FROM t."countrycode" AND s."IndicatorCode" IS NOT DISTINCT FROM t."indicatorcode"
),
st AS (
    SELECT *, CASE WHEN tn IS NULL THEN 'source_only' WHEN sn IS NULL THEN 'target_only'
                   WHEN m0 AND m1 AND m2 AND m3 AND m4 AND m5 AND m6 AND m7 AND m8 AND m9 AND m10 AND m11 AND m12 AND m13 AND m14 AND m15 AND m16 AND m17 AND m18 AND m19 AND m20 AND m21 AND m22 AND m23 AND m24 AND m25 AND m26 AND m27 AND m28 AND m29 AND m30 AND m31 AND m32 AND m33 AND m34 AND m35 AND m36 AND m37 AND m38 AND m39 AND m40 AND m41 AND m42 AND m43 AND m44 AND m45 AND m46 AND m47 AND m48 AND m49 AND m50 AND m51 AND m52 AND m53 AND m54 AND m55 AND m56 AND m57 AND m58 AND m59 AND m60 AND m61 AND m62 AND m63 THEN 'matched' ELSE 'mismatched' END AS status
    FROM j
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
SELECT 66 AS columns_shared, 64 AS columns_compared, 0 AS columns_source_only, 0 AS columns_target_only,
       source_rows, target_rows, source_distinct_keys, target_distinct_keys,
       source_rows - source_distinct_keys AS source_duplicate_rows, target_rows - target_distinct_keys AS target_duplicate_rows,
       rows_matched, rows_mismatched, rows_source_only, rows_target_only,
       rows_mismatched + rows_source_only + rows_target_only = 0 AS passed
FROM c
