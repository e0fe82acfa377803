-- Per compared indicators column with a mismatch: matched and mismatched common keys.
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
agg AS (
    SELECT CAST(coalesce(sum(sn), 0) AS BIGINT) AS source_rows, CAST(coalesce(sum(tn), 0) AS BIGINT) AS target_rows,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL) AS common_rows,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m0) AS x0,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m1) AS x1,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m2) AS x2,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m3) AS x3,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m4) AS x4,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m5) AS x5,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m6) AS x6,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m7) AS x7,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m8) AS x8,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m9) AS x9,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m10) AS x10,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m11) AS x11,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m12) AS x12,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m13) AS x13,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m14) AS x14,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m15) AS x15,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m16) AS x16,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m17) AS x17,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m18) AS x18,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m19) AS x19,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m20) AS x20,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m21) AS x21,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m22) AS x22,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m23) AS x23,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m24) AS x24,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m25) AS x25,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m26) AS x26,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m27) AS x27,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m28) AS x28,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m29) AS x29,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m30) AS x30,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m31) AS x31,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m32) AS x32,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m33) AS x33,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m34) AS x34,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m35) AS x35,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m36) AS x36,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m37) AS x37,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m38) AS x38,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m39) AS x39,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m40) AS x40,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m41) AS x41,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m42) AS x42,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m43) AS x43,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m44) AS x44,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m45) AS x45,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m46) AS x46,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m47) AS x47,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m48) AS x48,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m49) AS x49,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m50) AS x50,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m51) AS x51,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m52) AS x52,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m53) AS x53,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m54) AS x54,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m55) AS x55,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m56) AS x56,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m57) AS x57,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m58) AS x58,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m59) AS x59,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m60) AS x60,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m61) AS x61,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m62) AS x62,
           count(*) FILTER (WHERE sn IS NOT NULL AND tn IS NOT NULL AND NOT m63) AS x63
    FROM st
),
per AS (
    SELECT 'CountryName' AS source_column, 'countryname' AS target_column, source_rows, target_rows, common_rows, x0 AS mismatched FROM agg
    UNION ALL SELECT 'IndicatorName' AS source_column, 'indicatorname' AS target_column, source_rows, target_rows, common_rows, x1 AS mismatched FROM agg
    UNION ALL SELECT 'Y1960' AS source_column, 'y1960' AS target_column, source_rows, target_rows, common_rows, x2 AS mismatched FROM agg
    UNION ALL SELECT 'Y1961' AS source_column, 'y1961' AS target_column, source_rows, target_rows, common_rows, x3 AS mismatched FROM agg
    UNION ALL SELECT 'Y1962' AS source_column, 'y1962' AS target_column, source_rows, target_rows, common_rows, x4 AS mismatched FROM agg
    UNION ALL SELECT 'Y1963' AS source_column, 'y1963' AS target_column, source_rows, target_rows, common_rows, x5 AS mismatched FROM agg
    UNION ALL SELECT 'Y1964' AS source_column, 'y1964' AS target_column, source_rows, target_rows, common_rows, x6 AS mismatched FROM agg
    UNION ALL SELECT 'Y1965' AS source_column, 'y1965' AS target_column, source_rows, target_rows, common_rows, x7 AS mismatched FROM agg
    UNION ALL SELECT 'Y1966' AS source_column, 'y1966' AS target_column, source_rows, target_rows, common_rows, x8 AS mismatched FROM agg
    UNION ALL SELECT 'Y1967' AS source_column, 'y1967' AS target_column, source_rows, target_rows, common_rows, x9 AS mismatched FROM agg
    UNION ALL SELECT 'Y1968' AS source_column, 'y1968' AS target_column, source_rows, target_rows, common_rows, x10 AS mismatched FROM agg
    UNION ALL SELECT 'Y1969' AS source_column, 'y1969' AS target_column, source_rows, target_rows, common_rows, x11 AS mismatched FROM agg
    UNION ALL SELECT 'Y1970' AS source_column, 'y1970' AS target_column, source_rows, target_rows, common_rows, x12 AS mismatched FROM agg
    UNION ALL SELECT 'Y1971' AS source_column, 'y1971' AS target_column, source_rows, target_rows, common_rows, x13 AS mismatched FROM agg
    UNION ALL SELECT 'Y1972' AS source_column, 'y1972' AS target_column, source_rows, target_rows, common_rows, x14 AS mismatched FROM agg
    UNION ALL SELECT 'Y1973' AS source_column, 'y1973' AS target_column, source_rows, target_rows, common_rows, x15 AS mismatched FROM agg
    UNION ALL SELECT 'Y1974' AS source_column, 'y1974' AS target_column, source_rows, target_rows, common_rows, x16 AS mismatched FROM agg
    UNION ALL SELECT 'Y1975' AS source_column, 'y1975' AS target_column, source_rows, target_rows, common_rows, x17 AS mismatched FROM agg
    UNION ALL SELECT 'Y1976' AS source_column, 'y1976' AS target_column, source_rows, target_rows, common_rows, x18 AS mismatched FROM agg
    UNION ALL SELECT 'Y1977' AS source_column, 'y1977' AS target_column, source_rows, target_rows, common_rows, x19 AS mismatched FROM agg
    UNION ALL SELECT 'Y1978' AS source_column, 'y1978' AS target_column, source_rows, target_rows, common_rows, x20 AS mismatched FROM agg
    UNION ALL SELECT 'Y1979' AS source_column, 'y1979' AS target_column, source_rows, target_rows, common_rows, x21 AS mismatched FROM agg
    UNION ALL SELECT 'Y1980' AS source_column, 'y1980' AS target_column, source_rows, target_rows, common_rows, x22 AS mismatched FROM agg
    UNION ALL SELECT 'Y1981' AS source_column, 'y1981' AS target_column, source_rows, target_rows, common_rows, x23 AS mismatched FROM agg
    UNION ALL SELECT 'Y1982' AS source_column, 'y1982' AS target_column, source_rows, target_rows, common_rows, x24 AS mismatched FROM agg
    UNION ALL SELECT 'Y1983' AS source_column, 'y1983' AS target_column, source_rows, target_rows, common_rows, x25 AS mismatched FROM agg
    UNION ALL SELECT 'Y1984' AS source_column, 'y1984' AS target_column, source_rows, target_rows, common_rows, x26 AS mismatched FROM agg
    UNION ALL SELECT 'Y1985' AS source_column, 'y1985' AS target_column, source_rows, target_rows, common_rows, x27 AS mismatched FROM agg
    UNION ALL SELECT 'Y1986' AS source_column, 'y1986' AS target_column, source_rows, target_rows, common_rows, x28 AS mismatched FROM agg
    UNION ALL SELECT 'Y1987' AS source_column, 'y1987' AS target_column, source_rows, target_rows, common_rows, x29 AS mismatched FROM agg
    UNION ALL SELECT 'Y1988' AS source_column, 'y1988' AS target_column, source_rows, target_rows, common_rows, x30 AS mismatched FROM agg
    UNION ALL SELECT 'Y1989' AS source_column, 'y1989' AS target_column, source_rows, target_rows, common_rows, x31 AS mismatched FROM agg
    UNION ALL SELECT 'Y1990' AS source_column, 'y1990' AS target_column, source_rows, target_rows, common_rows, x32 AS mismatched FROM agg
    UNION ALL SELECT 'Y1991' AS source_column, 'y1991' AS target_column, source_rows, target_rows, common_rows, x33 AS mismatched FROM agg
    UNION ALL SELECT 'Y1992' AS source_column, 'y1992' AS target_column, source_rows, target_rows, common_rows, x34 AS mismatched FROM agg
    UNION ALL SELECT 'Y1993' AS source_column, 'y1993' AS target_column, source_rows, target_rows, common_rows, x35 AS mismatched FROM agg
    UNION ALL SELECT 'Y1994' AS source_column, 'y1994' AS target_column, source_rows, target_rows, common_rows, x36 AS mismatched FROM agg
    UNION ALL SELECT 'Y1995' AS source_column, 'y1995' AS target_column, source_rows, target_rows, common_rows, x37 AS mismatched FROM agg
    UNION ALL SELECT 'Y1996' AS source_column, 'y1996' AS target_column, source_rows, target_rows, common_rows, x38 AS mismatched FROM agg
    UNION ALL SELECT 'Y1997' AS source_column, 'y1997' AS target_column, source_rows, target_rows, common_rows, x39 AS mismatched FROM agg
    UNION ALL SELECT 'Y1998' AS source_column, 'y1998' AS target_column, source_rows, target_rows, common_rows, x40 AS mismatched FROM agg
    UNION ALL SELECT 'Y1999' AS source_column, 'y1999' AS target_column, source_rows, target_rows, common_rows, x41 AS mismatched FROM agg
    UNION ALL SELECT 'Y2000' AS source_column, 'y2000' AS target_column, source_rows, target_rows, common_rows, x42 AS mismatched FROM agg
    UNION ALL SELECT 'Y2001' AS source_column, 'y2001' AS target_column, source_rows, target_rows, common_rows, x43 AS mismatched FROM agg
    UNION ALL SELECT 'Y2002' AS source_column, 'y2002' AS target_column, source_rows, target_rows, common_rows, x44 AS mismatched FROM agg
    UNION ALL SELECT 'Y2003' AS source_column, 'y2003' AS target_column, source_rows, target_rows, common_rows, x45 AS mismatched FROM agg
    UNION ALL SELECT 'Y2004' AS source_column, 'y2004' AS target_column, source_rows, target_rows, common_rows, x46 AS mismatched FROM agg
    UNION ALL SELECT 'Y2005' AS source_column, 'y2005' AS target_column, source_rows, target_rows, common_rows, x47 AS mismatched FROM agg
    UNION ALL SELECT 'Y2006' AS source_column, 'y2006' AS target_column, source_rows, target_rows, common_rows, x48 AS mismatched FROM agg
    UNION ALL SELECT 'Y2007' AS source_column, 'y2007' AS target_column, source_rows, target_rows, common_rows, x49 AS mismatched FROM agg
    UNION ALL SELECT 'Y2008' AS source_column, 'y2008' AS target_column, source_rows, target_rows, common_rows, x50 AS mismatched FROM agg
    UNION ALL SELECT 'Y2009' AS source_column, 'y2009' AS target_column, source_rows, target_rows, common_rows, x51 AS mismatched FROM agg
    UNION ALL SELECT 'Y2010' AS source_column, 'y2010' AS target_column, source_rows, target_rows, common_rows, x52 AS mismatched FROM agg
    UNION ALL SELECT 'Y2011' AS source_column, 'y2011' AS target_column, source_rows, target_rows, common_rows, x53 AS mismatched FROM agg
    UNION ALL SELECT 'Y2012' AS source_column, 'y2012' AS target_column, source_rows, target_rows, common_rows, x54 AS mismatched FROM agg
    UNION ALL SELECT 'Y2013' AS source_column, 'y2013' AS target_column, source_rows, target_rows, common_rows, x55 AS mismatched FROM agg
    UNION ALL SELECT 'Y2014' AS source_column, 'y2014' AS target_column, source_rows, target_rows, common_rows, x56 AS mismatched FROM agg
    UNION ALL SELECT 'Y2015' AS source_column, 'y2015' AS target_column, source_rows, target_rows, common_rows, x57 AS mismatched FROM agg
    UNION ALL SELECT 'Y2016' AS source_column, 'y2016' AS target_column, source_rows, target_rows, common_rows, x58 AS mismatched FROM agg
    UNION ALL SELECT 'Y2017' AS source_column, 'y2017' AS target_column, source_rows, target_rows, common_rows, x59 AS mismatched FROM agg
    UNION ALL SELECT 'Y2018' AS source_column, 'y2018' AS target_column, source_rows, target_rows, common_rows, x60 AS mismatched FROM agg
    UNION ALL SELECT 'Y2019' AS source_column, 'y2019' AS target_column, source_rows, target_rows, common_rows, x61 AS mismatched FROM agg
    UNION ALL SELECT 'Y2020' AS source_column, 'y2020' AS target_column, source_rows, target_rows, common_rows, x62 AS mismatched FROM agg
    UNION ALL SELECT 'Y2021' AS source_column, 'y2021' AS target_column, source_rows, target_rows, common_rows, x63 AS mismatched FROM agg
)
SELECT source_column, target_column, source_rows, target_rows, common_rows, common_rows - mismatched AS matched, mismatched
FROM per WHERE mismatched > 0
