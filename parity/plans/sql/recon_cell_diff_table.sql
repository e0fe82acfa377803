-- Every differing cell of indicators against indicators_loaded over common keys.
WITH s0 AS (SELECT *, row_number() OVER (PARTITION BY "CountryCode", "IndicatorCode" ORDER BY "CountryName" ASC NULLS FIRST, "IndicatorName" ASC NULLS FIRST, "Y1960" ASC NULLS FIRST, "Y1961" ASC NULLS FIRST, "Y1962" ASC NULLS FIRST, "Y1963" ASC NULLS FIRST, "Y1964" ASC NULLS FIRST, "Y1965" ASC NULLS FIRST, "Y1966" ASC NULLS FIRST, "Y1967" ASC NULLS FIRST, "Y1968" ASC NULLS FIRST, "Y1969" ASC NULLS FIRST, "Y1970" ASC NULLS FIRST, "Y1971" ASC NULLS FIRST, "Y1972" ASC NULLS FIRST, "Y1973" ASC NULLS FIRST, "Y1974" ASC NULLS FIRST, "Y1975" ASC NULLS FIRST, "Y1976" ASC NULLS FIRST, "Y1977" ASC NULLS FIRST, "Y1978" ASC NULLS FIRST, "Y1979" ASC NULLS FIRST, "Y1980" ASC NULLS FIRST, "Y1981" ASC NULLS FIRST, "Y1982" ASC NULLS FIRST, "Y1983" ASC NULLS FIRST, "Y1984" ASC NULLS FIRST, "Y1985" ASC NULLS FIRST, "Y1986" ASC NULLS FIRST, "Y1987" ASC NULLS FIRST, "Y1988" ASC NULLS FIRST, "Y1989" ASC NULLS FIRST, "Y1990" ASC NULLS FIRST, "Y1991" ASC NULLS FIRST, "Y1992" ASC NULLS FIRST, "Y1993" ASC NULLS FIRST, "Y1994" ASC NULLS FIRST, "Y1995" ASC NULLS FIRST, "Y1996" ASC NULLS FIRST, "Y1997" ASC NULLS FIRST, "Y1998" ASC NULLS FIRST, "Y1999" ASC NULLS FIRST, "Y2000" ASC NULLS FIRST, "Y2001" ASC NULLS FIRST, "Y2002" ASC NULLS FIRST, "Y2003" ASC NULLS FIRST, "Y2004" ASC NULLS FIRST, "Y2005" ASC NULLS FIRST, "Y2006" ASC NULLS FIRST, "Y2007" ASC NULLS FIRST, "Y2008" ASC NULLS FIRST, "Y2009" ASC NULLS FIRST, "Y2010" ASC NULLS FIRST, "Y2011" ASC NULLS FIRST, "Y2012" ASC NULLS FIRST, "Y2013" ASC NULLS FIRST, "Y2014" ASC NULLS FIRST, "Y2015" ASC NULLS FIRST, "Y2016" ASC NULLS FIRST, "Y2017" ASC NULLS FIRST, "Y2018" ASC NULLS FIRST, "Y2019" ASC NULLS FIRST, "Y2020" ASC NULLS FIRST, "Y2021" ASC NULLS FIRST) AS _rn FROM indicators),
s AS (SELECT * FROM s0 WHERE _rn = 1),
t0 AS (SELECT *, row_number() OVER (PARTITION BY "countrycode", "indicatorcode" ORDER BY "countryname" ASC NULLS FIRST, "indicatorname" ASC NULLS FIRST, "y1960" ASC NULLS FIRST, "y1961" ASC NULLS FIRST, "y1962" ASC NULLS FIRST, "y1963" ASC NULLS FIRST, "y1964" ASC NULLS FIRST, "y1965" ASC NULLS FIRST, "y1966" ASC NULLS FIRST, "y1967" ASC NULLS FIRST, "y1968" ASC NULLS FIRST, "y1969" ASC NULLS FIRST, "y1970" ASC NULLS FIRST, "y1971" ASC NULLS FIRST, "y1972" ASC NULLS FIRST, "y1973" ASC NULLS FIRST, "y1974" ASC NULLS FIRST, "y1975" ASC NULLS FIRST, "y1976" ASC NULLS FIRST, "y1977" ASC NULLS FIRST, "y1978" ASC NULLS FIRST, "y1979" ASC NULLS FIRST, "y1980" ASC NULLS FIRST, "y1981" ASC NULLS FIRST, "y1982" ASC NULLS FIRST, "y1983" ASC NULLS FIRST, "y1984" ASC NULLS FIRST, "y1985" ASC NULLS FIRST, "y1986" ASC NULLS FIRST, "y1987" ASC NULLS FIRST, "y1988" ASC NULLS FIRST, "y1989" ASC NULLS FIRST, "y1990" ASC NULLS FIRST, "y1991" ASC NULLS FIRST, "y1992" ASC NULLS FIRST, "y1993" ASC NULLS FIRST, "y1994" ASC NULLS FIRST, "y1995" ASC NULLS FIRST, "y1996" ASC NULLS FIRST, "y1997" ASC NULLS FIRST, "y1998" ASC NULLS FIRST, "y1999" ASC NULLS FIRST, "y2000" ASC NULLS FIRST, "y2001" ASC NULLS FIRST, "y2002" ASC NULLS FIRST, "y2003" ASC NULLS FIRST, "y2004" ASC NULLS FIRST, "y2005" ASC NULLS FIRST, "y2006" ASC NULLS FIRST, "y2007" ASC NULLS FIRST, "y2008" ASC NULLS FIRST, "y2009" ASC NULLS FIRST, "y2010" ASC NULLS FIRST, "y2011" ASC NULLS FIRST, "y2012" ASC NULLS FIRST, "y2013" ASC NULLS FIRST, "y2014" ASC NULLS FIRST, "y2015" ASC NULLS FIRST, "y2016" ASC NULLS FIRST, "y2017" ASC NULLS FIRST, "y2018" ASC NULLS FIRST, "y2019" ASC NULLS FIRST, "y2020" ASC NULLS FIRST, "y2021" ASC NULLS FIRST) AS _rn FROM indicators_loaded),
t AS (SELECT * FROM t0 WHERE _rn = 1),
d AS (
    SELECT s.CountryCode, s.IndicatorCode, 'CountryName' AS column_name, CAST(s."CountryName" AS VARCHAR) AS source_value, CAST(t."countryname" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."CountryName" IS DISTINCT FROM t."countryname"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'IndicatorName' AS column_name, CAST(s."IndicatorName" AS VARCHAR) AS source_value, CAST(t."indicatorname" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."IndicatorName" IS DISTINCT FROM t."indicatorname"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1960' AS column_name, CAST(s."Y1960" AS VARCHAR) AS source_value, CAST(t."y1960" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1960" IS DISTINCT FROM t."y1960"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1961' AS column_name, CAST(s."Y1961" AS VARCHAR) AS source_value, CAST(t."y1961" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1961" IS DISTINCT FROM t."y1961"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1962' AS column_name, CAST(s."Y1962" AS VARCHAR) AS source_value, CAST(t."y1962" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1962" IS DISTINCT FROM t."y1962"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1963' AS column_name, CAST(s."Y1963" AS VARCHAR) AS source_value, CAST(t."y1963" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1963" IS DISTINCT FROM t."y1963"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1964' AS column_name, CAST(s."Y1964" AS VARCHAR) AS source_value, CAST(t."y1964" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1964" IS DISTINCT FROM t."y1964"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1965' AS column_name, CAST(s."Y1965" AS VARCHAR) AS source_value, CAST(t."y1965" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1965" IS DISTINCT FROM t."y1965"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1966' AS column_name, CAST(s."Y1966" AS VARCHAR) AS source_value, CAST(t."y1966" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1966" IS DISTINCT FROM t."y1966"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1967' AS column_name, CAST(s."Y1967" AS VARCHAR) AS source_value, CAST(t."y1967" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1967" IS DISTINCT FROM t."y1967"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1968' AS column_name, CAST(s."Y1968" AS VARCHAR) AS source_value, CAST(t."y1968" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1968" IS DISTINCT FROM t."y1968"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1969' AS column_name, CAST(s."Y1969" AS VARCHAR) AS source_value, CAST(t."y1969" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1969" IS DISTINCT FROM t."y1969"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1970' AS column_name, CAST(s."Y1970" AS VARCHAR) AS source_value, CAST(t."y1970" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1970" IS DISTINCT FROM t."y1970"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1971' AS column_name, CAST(s."Y1971" AS VARCHAR) AS source_value, CAST(t."y1971" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1971" IS DISTINCT FROM t."y1971"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1972' AS column_name, CAST(s."Y1972" AS VARCHAR) AS source_value, CAST(t."y1972" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1972" IS DISTINCT FROM t."y1972"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1973' AS column_name, CAST(s."Y1973" AS VARCHAR) AS source_value, CAST(t."y1973" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1973" IS DISTINCT FROM t."y1973"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1974' AS column_name, CAST(s."Y1974" AS VARCHAR) AS source_value, CAST(t."y1974" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1974" IS DISTINCT FROM t."y1974"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1975' AS column_name, CAST(s."Y1975" AS VARCHAR) AS source_value, CAST(t."y1975" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1975" IS DISTINCT FROM t."y1975"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1976' AS column_name, CAST(s."Y1976" AS VARCHAR) AS source_value, CAST(t."y1976" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1976" IS DISTINCT FROM t."y1976"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1977' AS column_name, CAST(s."Y1977" AS VARCHAR) AS source_value, CAST(t."y1977" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1977" IS DISTINCT FROM t."y1977"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1978' AS column_name, CAST(s."Y1978" AS VARCHAR) AS source_value, CAST(t."y1978" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1978" IS DISTINCT FROM t."y1978"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1979' AS column_name, CAST(s."Y1979" AS VARCHAR) AS source_value, CAST(t."y1979" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1979" IS DISTINCT FROM t."y1979"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1980' AS column_name, CAST(s."Y1980" AS VARCHAR) AS source_value, CAST(t."y1980" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1980" IS DISTINCT FROM t."y1980"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1981' AS column_name, CAST(s."Y1981" AS VARCHAR) AS source_value, CAST(t."y1981" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1981" IS DISTINCT FROM t."y1981"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1982' AS column_name, CAST(s."Y1982" AS VARCHAR) AS source_value, CAST(t."y1982" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1982" IS DISTINCT FROM t."y1982"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1983' AS column_name, CAST(s."Y1983" AS VARCHAR) AS source_value, CAST(t."y1983" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1983" IS DISTINCT FROM t."y1983"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1984' AS column_name, CAST(s."Y1984" AS VARCHAR) AS source_value, CAST(t."y1984" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1984" IS DISTINCT FROM t."y1984"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1985' AS column_name, CAST(s."Y1985" AS VARCHAR) AS source_value, CAST(t."y1985" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1985" IS DISTINCT FROM t."y1985"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1986' AS column_name, CAST(s."Y1986" AS VARCHAR) AS source_value, CAST(t."y1986" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1986" IS DISTINCT FROM t."y1986"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1987' AS column_name, CAST(s."Y1987" AS VARCHAR) AS source_value, CAST(t."y1987" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1987" IS DISTINCT FROM t."y1987"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1988' AS column_name, CAST(s."Y1988" AS VARCHAR) AS source_value, CAST(t."y1988" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1988" IS DISTINCT FROM t."y1988"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1989' AS column_name, CAST(s."Y1989" AS VARCHAR) AS source_value, CAST(t."y1989" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1989" IS DISTINCT FROM t."y1989"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1990' AS column_name, CAST(s."Y1990" AS VARCHAR) AS source_value, CAST(t."y1990" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1990" IS DISTINCT FROM t."y1990"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1991' AS column_name, CAST(s."Y1991" AS VARCHAR) AS source_value, CAST(t."y1991" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1991" IS DISTINCT FROM t."y1991"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1992' AS column_name, CAST(s."Y1992" AS VARCHAR) AS source_value, CAST(t."y1992" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1992" IS DISTINCT FROM t."y1992"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1993' AS column_name, CAST(s."Y1993" AS VARCHAR) AS source_value, CAST(t."y1993" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1993" IS DISTINCT FROM t."y1993"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1994' AS column_name, CAST(s."Y1994" AS VARCHAR) AS source_value, CAST(t."y1994" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1994" IS DISTINCT FROM t."y1994"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1995' AS column_name, CAST(s."Y1995" AS VARCHAR) AS source_value, CAST(t."y1995" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1995" IS DISTINCT FROM t."y1995"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1996' AS column_name, CAST(s."Y1996" AS VARCHAR) AS source_value, CAST(t."y1996" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1996" IS DISTINCT FROM t."y1996"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1997' AS column_name, CAST(s."Y1997" AS VARCHAR) AS source_value, CAST(t."y1997" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1997" IS DISTINCT FROM t."y1997"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1998' AS column_name, CAST(s."Y1998" AS VARCHAR) AS source_value, CAST(t."y1998" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1998" IS DISTINCT FROM t."y1998"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y1999' AS column_name, CAST(s."Y1999" AS VARCHAR) AS source_value, CAST(t."y1999" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y1999" IS DISTINCT FROM t."y1999"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2000' AS column_name, CAST(s."Y2000" AS VARCHAR) AS source_value, CAST(t."y2000" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2000" IS DISTINCT FROM t."y2000"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2001' AS column_name, CAST(s."Y2001" AS VARCHAR) AS source_value, CAST(t."y2001" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2001" IS DISTINCT FROM t."y2001"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2002' AS column_name, CAST(s."Y2002" AS VARCHAR) AS source_value, CAST(t."y2002" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2002" IS DISTINCT FROM t."y2002"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2003' AS column_name, CAST(s."Y2003" AS VARCHAR) AS source_value, CAST(t."y2003" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2003" IS DISTINCT FROM t."y2003"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2004' AS column_name, CAST(s."Y2004" AS VARCHAR) AS source_value, CAST(t."y2004" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2004" IS DISTINCT FROM t."y2004"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2005' AS column_name, CAST(s."Y2005" AS VARCHAR) AS source_value, CAST(t."y2005" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2005" IS DISTINCT FROM t."y2005"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2006' AS column_name, CAST(s."Y2006" AS VARCHAR) AS source_value, CAST(t."y2006" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2006" IS DISTINCT FROM t."y2006"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2007' AS column_name, CAST(s."Y2007" AS VARCHAR) AS source_value, CAST(t."y2007" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2007" IS DISTINCT FROM t."y2007"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2008' AS column_name, CAST(s."Y2008" AS VARCHAR) AS source_value, CAST(t."y2008" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2008" IS DISTINCT FROM t."y2008"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2009' AS column_name, CAST(s."Y2009" AS VARCHAR) AS source_value, CAST(t."y2009" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2009" IS DISTINCT FROM t."y2009"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2010' AS column_name, CAST(s."Y2010" AS VARCHAR) AS source_value, CAST(t."y2010" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2010" IS DISTINCT FROM t."y2010"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2011' AS column_name, CAST(s."Y2011" AS VARCHAR) AS source_value, CAST(t."y2011" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2011" IS DISTINCT FROM t."y2011"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2012' AS column_name, CAST(s."Y2012" AS VARCHAR) AS source_value, CAST(t."y2012" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2012" IS DISTINCT FROM t."y2012"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2013' AS column_name, CAST(s."Y2013" AS VARCHAR) AS source_value, CAST(t."y2013" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2013" IS DISTINCT FROM t."y2013"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2014' AS column_name, CAST(s."Y2014" AS VARCHAR) AS source_value, CAST(t."y2014" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2014" IS DISTINCT FROM t."y2014"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2015' AS column_name, CAST(s."Y2015" AS VARCHAR) AS source_value, CAST(t."y2015" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2015" IS DISTINCT FROM t."y2015"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2016' AS column_name, CAST(s."Y2016" AS VARCHAR) AS source_value, CAST(t."y2016" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2016" IS DISTINCT FROM t."y2016"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2017' AS column_name, CAST(s."Y2017" AS VARCHAR) AS source_value, CAST(t."y2017" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2017" IS DISTINCT FROM t."y2017"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2018' AS column_name, CAST(s."Y2018" AS VARCHAR) AS source_value, CAST(t."y2018" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2018" IS DISTINCT FROM t."y2018"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2019' AS column_name, CAST(s."Y2019" AS VARCHAR) AS source_value, CAST(t."y2019" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2019" IS DISTINCT FROM t."y2019"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2020' AS column_name, CAST(s."Y2020" AS VARCHAR) AS source_value, CAST(t."y2020" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2020" IS DISTINCT FROM t."y2020"
    UNION ALL SELECT s.CountryCode, s.IndicatorCode, 'Y2021' AS column_name, CAST(s."Y2021" AS VARCHAR) AS source_value, CAST(t."y2021" AS VARCHAR) AS target_value FROM s JOIN t ON s.CountryCode IS NOT DISTINCT FROM t.countrycode AND s.IndicatorCode IS NOT DISTINCT FROM t.indicatorcode WHERE s."Y2021" IS DISTINCT FROM t."y2021"
)
SELECT * FROM d
