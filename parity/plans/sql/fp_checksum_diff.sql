-- Distinct whole indicators rows found on one side only, with their count on that side.
WITH s AS (SELECT "CountryCode", "CountryName", "IndicatorCode", "IndicatorName", "Y1960", "Y1961", "Y1962", "Y1963", "Y1964", "Y1965", "Y1966", "Y1967", "Y1968", "Y1969", "Y1970", "Y1971", "Y1972", "Y1973", "Y1974", "Y1975", "Y1976", "Y1977", "Y1978", "Y1979", "Y1980", "Y1981", "Y1982", "Y1983", "Y1984", "Y1985", "Y1986", "Y1987", "Y1988", "Y1989", "Y1990", "Y1991", "Y1992", "Y1993", "Y1994", "Y1995", "Y1996", "Y1997", "Y1998", "Y1999", "Y2000", "Y2001", "Y2002", "Y2003", "Y2004", "Y2005", "Y2006", "Y2007", "Y2008", "Y2009", "Y2010", "Y2011", "Y2012", "Y2013", "Y2014", "Y2015", "Y2016", "Y2017", "Y2018", "Y2019", "Y2020", "Y2021", count(*) AS n FROM indicators GROUP BY ALL),
t AS (SELECT "countrycode", "countryname", "indicatorcode", "indicatorname", "y1960", "y1961", "y1962", "y1963", "y1964", "y1965", "y1966", "y1967", "y1968", "y1969", "y1970", "y1971", "y1972", "y1973", "y1974", "y1975", "y1976", "y1977", "y1978", "y1979", "y1980", "y1981", "y1982", "y1983", "y1984", "y1985", "y1986", "y1987", "y1988", "y1989", "y1990", "y1991", "y1992", "y1993", "y1994", "y1995", "y1996", "y1997", "y1998", "y1999", "y2000", "y2001", "y2002", "y2003", "y2004", "y2005", "y2006", "y2007", "y2008", "y2009", "y2010", "y2011", "y2012", "y2013", "y2014", "y2015", "y2016", "y2017", "y2018", "y2019", "y2020", "y2021", count(*) AS n FROM indicators_loaded GROUP BY ALL)
SELECT 'source' AS side, s.CountryCode, s.IndicatorCode, s.n AS occurrences FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE s."CountryCode" IS NOT DISTINCT FROM t."countrycode" AND s."CountryName" IS NOT DISTINCT FROM t."countryname" AND s."IndicatorCode" IS NOT DISTINCT FROM t."indicatorcode" AND s."IndicatorName" IS NOT DISTINCT FROM t."indicatorname" AND s."Y1960" IS NOT DISTINCT FROM t."y1960" AND s."Y1961" IS NOT DISTINCT FROM t."y1961" AND s."Y1962" IS NOT DISTINCT FROM t."y1962" AND s."Y1963" IS NOT DISTINCT FROM t."y1963" AND s."Y1964" IS NOT DISTINCT FROM t."y1964" AND s."Y1965" IS NOT DISTINCT FROM t."y1965" AND s."Y1966" IS NOT DISTINCT FROM t."y1966" AND s."Y1967" IS NOT DISTINCT FROM t."y1967" AND s."Y1968" IS NOT DISTINCT FROM t."y1968" AND s."Y1969" IS NOT DISTINCT FROM t."y1969" AND s."Y1970" IS NOT DISTINCT FROM t."y1970" AND s."Y1971" IS NOT DISTINCT FROM t."y1971" AND s."Y1972" IS NOT DISTINCT FROM t."y1972" AND s."Y1973" IS NOT DISTINCT FROM t."y1973" AND s."Y1974" IS NOT DISTINCT FROM t."y1974" AND s."Y1975" IS NOT DISTINCT FROM t."y1975" AND s."Y1976" IS NOT DISTINCT FROM t."y1976" AND s."Y1977" IS NOT DISTINCT FROM t."y1977" AND s."Y1978" IS NOT DISTINCT FROM t."y1978" AND s."Y1979" IS NOT DISTINCT FROM t."y1979" AND s."Y1980" IS NOT DISTINCT FROM t."y1980" AND s."Y1981" IS NOT DISTINCT FROM t."y1981" AND s."Y1982" IS NOT DISTINCT FROM t."y1982" AND s."Y1983" IS NOT DISTINCT FROM t."y1983" AND s."Y1984" IS NOT DISTINCT FROM t."y1984" AND s."Y1985" IS NOT DISTINCT FROM t."y1985" AND s."Y1986" IS NOT DISTINCT FROM t."y1986" AND s."Y1987" IS NOT DISTINCT FROM t."y1987" AND s."Y1988" IS NOT DISTINCT FROM t."y1988" AND s."Y1989" IS NOT DISTINCT FROM t."y1989" AND s."Y1990" IS NOT DISTINCT FROM t."y1990" AND s."Y1991" IS NOT DISTINCT FROM t."y1991" AND s."Y1992" IS NOT DISTINCT FROM t."y1992" AND s."Y1993" IS NOT DISTINCT FROM t."y1993" AND s."Y1994" IS NOT DISTINCT FROM t."y1994" AND s."Y1995" IS NOT DISTINCT FROM t."y1995" AND s."Y1996" IS NOT DISTINCT FROM t."y1996" AND s."Y1997" IS NOT DISTINCT FROM t."y1997" AND s."Y1998" IS NOT DISTINCT FROM t."y1998" AND s."Y1999" IS NOT DISTINCT FROM t."y1999" AND s."Y2000" IS NOT DISTINCT FROM t."y2000" AND s."Y2001" IS NOT DISTINCT FROM t."y2001" AND s."Y2002" IS NOT DISTINCT FROM t."y2002" AND s."Y2003" IS NOT DISTINCT FROM t."y2003" AND s."Y2004" IS NOT DISTINCT FROM t."y2004" AND s."Y2005" IS NOT DISTINCT FROM t."y2005" AND s."Y2006" IS NOT DISTINCT FROM t."y2006" AND s."Y2007" IS NOT DISTINCT FROM t."y2007" AND s."Y2008" IS NOT DISTINCT FROM t."y2008" AND s."Y2009" IS NOT DISTINCT FROM t."y2009" AND s."Y2010" IS NOT DISTINCT FROM t."y2010" AND s."Y2011" IS NOT DISTINCT FROM t."y2011" AND s."Y2012" IS NOT DISTINCT FROM t."y2012" AND s."Y2013" IS NOT DISTINCT FROM t."y2013" AND s."Y2014" IS NOT DISTINCT FROM t."y2014" AND s."Y2015" IS NOT DISTINCT FROM t."y2015" AND s."Y2016" IS NOT DISTINCT FROM t."y2016" AND s."Y2017" IS NOT DISTINCT FROM t."y2017" AND s."Y2018" IS NOT DISTINCT FROM t."y2018" AND s."Y2019" IS NOT DISTINCT FROM t."y2019" AND s."Y2020" IS NOT DISTINCT FROM t."y2020" AND s."Y2021" IS NOT DISTINCT FROM t."y2021")
UNION ALL
SELECT 'target', t.countrycode, t.indicatorcode, t.n FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s."CountryCode" IS NOT DISTINCT FROM t."countrycode" AND s."CountryName" IS NOT DISTINCT FROM t."countryname" AND s."IndicatorCode" IS NOT DISTINCT FROM t."indicatorcode" AND s."IndicatorName" IS NOT DISTINCT FROM t."indicatorname" AND s."Y1960" IS NOT DISTINCT FROM t."y1960" AND s."Y1961" IS NOT DISTINCT FROM t."y1961" AND s."Y1962" IS NOT DISTINCT FROM t."y1962" AND s."Y1963" IS NOT DISTINCT FROM t."y1963" AND s."Y1964" IS NOT DISTINCT FROM t."y1964" AND s."Y1965" IS NOT DISTINCT FROM t."y1965" AND s."Y1966" IS NOT DISTINCT FROM t."y1966" AND s."Y1967" IS NOT DISTINCT FROM t."y1967" AND s."Y1968" IS NOT DISTINCT FROM t."y1968" AND s."Y1969" IS NOT DISTINCT FROM t."y1969" AND s."Y1970" IS NOT DISTINCT FROM t."y1970" AND s."Y1971" IS NOT DISTINCT FROM t."y1971" AND s."Y1972" IS NOT DISTINCT FROM t."y1972" AND s."Y1973" IS NOT DISTINCT FROM t."y1973" AND s."Y1974" IS NOT DISTINCT FROM t."y1974" AND s."Y1975" IS NOT DISTINCT FROM t."y1975" AND s."Y1976" IS NOT DISTINCT FROM t."y1976" AND s."Y1977" IS NOT DISTINCT FROM t."y1977" AND s."Y1978" IS NOT DISTINCT FROM t."y1978" AND s."Y1979" IS NOT DISTINCT FROM t."y1979" AND s."Y1980" IS NOT DISTINCT FROM t."y1980" AND s."Y1981" IS NOT DISTINCT FROM t."y1981" AND s."Y1982" IS NOT DISTINCT FROM t."y1982" AND s."Y1983" IS NOT DISTINCT FROM t."y1983" AND s."Y1984" IS NOT DISTINCT FROM t."y1984" AND s."Y1985" IS NOT DISTINCT FROM t."y1985" AND s."Y1986" IS NOT DISTINCT FROM t."y1986" AND s."Y1987" IS NOT DISTINCT FROM t."y1987" AND s."Y1988" IS NOT DISTINCT FROM t."y1988" AND s."Y1989" IS NOT DISTINCT FROM t."y1989" AND s."Y1990" IS NOT DISTINCT FROM t."y1990" AND s."Y1991" IS NOT DISTINCT FROM t."y1991" AND s."Y1992" IS NOT DISTINCT FROM t."y1992" AND s."Y1993" IS NOT DISTINCT FROM t."y1993" AND s."Y1994" IS NOT DISTINCT FROM t."y1994" AND s."Y1995" IS NOT DISTINCT FROM t."y1995" AND s."Y1996" IS NOT DISTINCT FROM t."y1996" AND s."Y1997" IS NOT DISTINCT FROM t."y1997" AND s."Y1998" IS NOT DISTINCT FROM t."y1998" AND s."Y1999" IS NOT DISTINCT FROM t."y1999" AND s."Y2000" IS NOT DISTINCT FROM t."y2000" AND s."Y2001" IS NOT DISTINCT FROM t."y2001" AND s."Y2002" IS NOT DISTINCT FROM t."y2002" AND s."Y2003" IS NOT DISTINCT FROM t."y2003" AND s."Y2004" IS NOT DISTINCT FROM t."y2004" AND s."Y2005" IS NOT DISTINCT FROM t."y2005" AND s."Y2006" IS NOT DISTINCT FROM t."y2006" AND s."Y2007" IS NOT DISTINCT FROM t."y2007" AND s."Y2008" IS NOT DISTINCT FROM t."y2008" AND s."Y2009" IS NOT DISTINCT FROM t."y2009" AND s."Y2010" IS NOT DISTINCT FROM t."y2010" AND s."Y2011" IS NOT DISTINCT FROM t."y2011" AND s."Y2012" IS NOT DISTINCT FROM t."y2012" AND s."Y2013" IS NOT DISTINCT FROM t."y2013" AND s."Y2014" IS NOT DISTINCT FROM t."y2014" AND s."Y2015" IS NOT DISTINCT FROM t."y2015" AND s."Y2016" IS NOT DISTINCT FROM t."y2016" AND s."Y2017" IS NOT DISTINCT FROM t."y2017" AND s."Y2018" IS NOT DISTINCT FROM t."y2018" AND s."Y2019" IS NOT DISTINCT FROM t."y2019" AND s."Y2020" IS NOT DISTINCT FROM t."y2020" AND s."Y2021" IS NOT DISTINCT FROM t."y2021")
