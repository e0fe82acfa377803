-- The eight fingerprint KPIs of indicators against indicators_loaded.
WITH s1 AS (
    SELECT count(*) AS rows_, CASE WHEN count(*) > count("CountryCode") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("CountryName") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("IndicatorCode") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("IndicatorName") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1960") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1961") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1962") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1963") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1964") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1965") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1966") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1967") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1968") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1969") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1970") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1971") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1972") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1973") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1974") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1975") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1976") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1977") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1978") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1979") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1980") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1981") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1982") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1983") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1984") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1985") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1986") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1987") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1988") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1989") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1990") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1991") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1992") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1993") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1994") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1995") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1996") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1997") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1998") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y1999") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2000") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2001") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2002") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2003") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2004") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2005") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2006") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2007") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2008") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2009") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2010") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2011") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2012") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2013") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2014") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2015") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2016") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2017") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2018") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2019") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2020") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("Y2021") THEN 1 ELSE 0 END AS null_cols,
           count(*) FILTER (WHERE "CountryCode" IS NULL AND "CountryName" IS NULL AND "IndicatorCode" IS NULL AND "IndicatorName" IS NULL AND "Y1960" IS NULL AND "Y1961" IS NULL AND "Y1962" IS NULL AND "Y1963" IS NULL AND "Y1964" IS NULL AND "Y1965" IS NULL AND "Y1966" IS NULL AND "Y1967" IS NULL AND "Y1968" IS NULL AND "Y1969" IS NULL AND "Y1970" IS NULL AND "Y1971" IS NULL AND "Y1972" IS NULL AND "Y1973" IS NULL AND "Y1974" IS NULL AND "Y1975" IS NULL AND "Y1976" IS NULL AND "Y1977" IS NULL AND "Y1978" IS NULL AND "Y1979" IS NULL AND "Y1980" IS NULL AND "Y1981" IS NULL AND "Y1982" IS NULL AND "Y1983" IS NULL AND "Y1984" IS NULL AND "Y1985" IS NULL AND "Y1986" IS NULL AND "Y1987" IS NULL AND "Y1988" IS NULL AND "Y1989" IS NULL AND "Y1990" IS NULL AND "Y1991" IS NULL AND "Y1992" IS NULL AND "Y1993" IS NULL AND "Y1994" IS NULL AND "Y1995" IS NULL AND "Y1996" IS NULL AND "Y1997" IS NULL AND "Y1998" IS NULL AND "Y1999" IS NULL AND "Y2000" IS NULL AND "Y2001" IS NULL AND "Y2002" IS NULL AND "Y2003" IS NULL AND "Y2004" IS NULL AND "Y2005" IS NULL AND "Y2006" IS NULL AND "Y2007" IS NULL AND "Y2008" IS NULL AND "Y2009" IS NULL AND "Y2010" IS NULL AND "Y2011" IS NULL AND "Y2012" IS NULL AND "Y2013" IS NULL AND "Y2014" IS NULL AND "Y2015" IS NULL AND "Y2016" IS NULL AND "Y2017" IS NULL AND "Y2018" IS NULL AND "Y2019" IS NULL AND "Y2020" IS NULL AND "Y2021" IS NULL) AS null_rows, count(*) FILTER (WHERE trim("CountryCode") = '') + count(*) FILTER (WHERE trim("CountryName") = '') + count(*) FILTER (WHERE trim("IndicatorCode") = '') + count(*) FILTER (WHERE trim("IndicatorName") = '') AS empty
    FROM indicators
),
t1 AS (
    SELECT count(*) AS rows_, CASE WHEN count(*) > count("countrycode") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("countryname") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("indicatorcode") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("indicatorname") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1960") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1961") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1962") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1963") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1964") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1965") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1966") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1967") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1968") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1969") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1970") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1971") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1972") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1973") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1974") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1975") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1976") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1977") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1978") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1979") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1980") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1981") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1982") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1983") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1984") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1985") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1986") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1987") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1988") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1989") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1990") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1991") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1992") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1993") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1994") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1995") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1996") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1997") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1998") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y1999") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2000") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2001") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2002") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2003") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2004") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2005") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2006") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2007") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2008") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2009") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2010") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2011") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2012") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2013") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2014") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2015") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2016") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2017") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2018") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2019") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2020") THEN 1 ELSE 0 END + CASE WHEN count(*) > count("y2021") THEN 1 ELSE 0 END AS null_cols,
           count(*) FILTER (WHERE "countrycode" IS NULL AND "countryname" IS NULL AND "indicatorcode" IS NULL AND "indicatorname" IS NULL AND "y1960" IS NULL AND "y1961" IS NULL AND "y1962" IS NULL AND "y1963" IS NULL AND "y1964" IS NULL AND "y1965" IS NULL AND "y1966" IS NULL AND "y1967" IS NULL AND "y1968" IS NULL AND "y1969" IS NULL AND "y1970" IS NULL AND "y1971" IS NULL AND "y1972" IS NULL AND "y1973" IS NULL AND "y1974" IS NULL AND "y1975" IS NULL AND "y1976" IS NULL AND "y1977" IS NULL AND "y1978" IS NULL AND "y1979" IS NULL AND "y1980" IS NULL AND "y1981" IS NULL AND "y1982" IS NULL AND "y1983" IS NULL AND "y1984" IS NULL AND "y1985" IS NULL AND "y1986" IS NULL AND "y1987" IS NULL AND "y1988" IS NULL AND "y1989" IS NULL AND "y1990" IS NULL AND "y1991" IS NULL AND "y1992" IS NULL AND "y1993" IS NULL AND "y1994" IS NULL AND "y1995" IS NULL AND "y1996" IS NULL AND "y1997" IS NULL AND "y1998" IS NULL AND "y1999" IS NULL AND "y2000" IS NULL AND "y2001" IS NULL AND "y2002" IS NULL AND "y2003" IS NULL AND "y2004" IS NULL AND "y2005" IS NULL AND "y2006" IS NULL AND "y2007" IS NULL AND "y2008" IS NULL AND "y2009" IS NULL AND "y2010" IS NULL AND "y2011" IS NULL AND "y2012" IS NULL AND "y2013" IS NULL AND "y2014" IS NULL AND "y2015" IS NULL AND "y2016" IS NULL AND "y2017" IS NULL AND "y2018" IS NULL AND "y2019" IS NULL AND "y2020" IS NULL AND "y2021" IS NULL) AS null_rows, count(*) FILTER (WHERE trim("countrycode") = '') + count(*) FILTER (WHERE trim("countryname") = '') + count(*) FILTER (WHERE trim("indicatorcode") = '') + count(*) FILTER (WHERE trim("indicatorname") = '') AS empty
    FROM indicators_loaded
),
sd AS (SELECT DISTINCT "CountryCode", "CountryName", "IndicatorCode", "IndicatorName", CASE WHEN "Y1960" = 0 THEN 0.0 ELSE "Y1960" END AS "Y1960", CASE WHEN "Y1961" = 0 THEN 0.0 ELSE "Y1961" END AS "Y1961", CASE WHEN "Y1962" = 0 THEN 0.0 ELSE "Y1962" END AS "Y1962", CASE WHEN "Y1963" = 0 THEN 0.0 ELSE "Y1963" END AS "Y1963", CASE WHEN "Y1964" = 0 THEN 0.0 ELSE "Y1964" END AS "Y1964", CASE WHEN "Y1965" = 0 THEN 0.0 ELSE "Y1965" END AS "Y1965", CASE WHEN "Y1966" = 0 THEN 0.0 ELSE "Y1966" END AS "Y1966", CASE WHEN "Y1967" = 0 THEN 0.0 ELSE "Y1967" END AS "Y1967", CASE WHEN "Y1968" = 0 THEN 0.0 ELSE "Y1968" END AS "Y1968", CASE WHEN "Y1969" = 0 THEN 0.0 ELSE "Y1969" END AS "Y1969", CASE WHEN "Y1970" = 0 THEN 0.0 ELSE "Y1970" END AS "Y1970", CASE WHEN "Y1971" = 0 THEN 0.0 ELSE "Y1971" END AS "Y1971", CASE WHEN "Y1972" = 0 THEN 0.0 ELSE "Y1972" END AS "Y1972", CASE WHEN "Y1973" = 0 THEN 0.0 ELSE "Y1973" END AS "Y1973", CASE WHEN "Y1974" = 0 THEN 0.0 ELSE "Y1974" END AS "Y1974", CASE WHEN "Y1975" = 0 THEN 0.0 ELSE "Y1975" END AS "Y1975", CASE WHEN "Y1976" = 0 THEN 0.0 ELSE "Y1976" END AS "Y1976", CASE WHEN "Y1977" = 0 THEN 0.0 ELSE "Y1977" END AS "Y1977", CASE WHEN "Y1978" = 0 THEN 0.0 ELSE "Y1978" END AS "Y1978", CASE WHEN "Y1979" = 0 THEN 0.0 ELSE "Y1979" END AS "Y1979", CASE WHEN "Y1980" = 0 THEN 0.0 ELSE "Y1980" END AS "Y1980", CASE WHEN "Y1981" = 0 THEN 0.0 ELSE "Y1981" END AS "Y1981", CASE WHEN "Y1982" = 0 THEN 0.0 ELSE "Y1982" END AS "Y1982", CASE WHEN "Y1983" = 0 THEN 0.0 ELSE "Y1983" END AS "Y1983", CASE WHEN "Y1984" = 0 THEN 0.0 ELSE "Y1984" END AS "Y1984", CASE WHEN "Y1985" = 0 THEN 0.0 ELSE "Y1985" END AS "Y1985", CASE WHEN "Y1986" = 0 THEN 0.0 ELSE "Y1986" END AS "Y1986", CASE WHEN "Y1987" = 0 THEN 0.0 ELSE "Y1987" END AS "Y1987", CASE WHEN "Y1988" = 0 THEN 0.0 ELSE "Y1988" END AS "Y1988", CASE WHEN "Y1989" = 0 THEN 0.0 ELSE "Y1989" END AS "Y1989", CASE WHEN "Y1990" = 0 THEN 0.0 ELSE "Y1990" END AS "Y1990", CASE WHEN "Y1991" = 0 THEN 0.0 ELSE "Y1991" END AS "Y1991", CASE WHEN "Y1992" = 0 THEN 0.0 ELSE "Y1992" END AS "Y1992", CASE WHEN "Y1993" = 0 THEN 0.0 ELSE "Y1993" END AS "Y1993", CASE WHEN "Y1994" = 0 THEN 0.0 ELSE "Y1994" END AS "Y1994", CASE WHEN "Y1995" = 0 THEN 0.0 ELSE "Y1995" END AS "Y1995", CASE WHEN "Y1996" = 0 THEN 0.0 ELSE "Y1996" END AS "Y1996", CASE WHEN "Y1997" = 0 THEN 0.0 ELSE "Y1997" END AS "Y1997", CASE WHEN "Y1998" = 0 THEN 0.0 ELSE "Y1998" END AS "Y1998", CASE WHEN "Y1999" = 0 THEN 0.0 ELSE "Y1999" END AS "Y1999", CASE WHEN "Y2000" = 0 THEN 0.0 ELSE "Y2000" END AS "Y2000", CASE WHEN "Y2001" = 0 THEN 0.0 ELSE "Y2001" END AS "Y2001", CASE WHEN "Y2002" = 0 THEN 0.0 ELSE "Y2002" END AS "Y2002", CASE WHEN "Y2003" = 0 THEN 0.0 ELSE "Y2003" END AS "Y2003", CASE WHEN "Y2004" = 0 THEN 0.0 ELSE "Y2004" END AS "Y2004", CASE WHEN "Y2005" = 0 THEN 0.0 ELSE "Y2005" END AS "Y2005", CASE WHEN "Y2006" = 0 THEN 0.0 ELSE "Y2006" END AS "Y2006", CASE WHEN "Y2007" = 0 THEN 0.0 ELSE "Y2007" END AS "Y2007", CASE WHEN "Y2008" = 0 THEN 0.0 ELSE "Y2008" END AS "Y2008", CASE WHEN "Y2009" = 0 THEN 0.0 ELSE "Y2009" END AS "Y2009", CASE WHEN "Y2010" = 0 THEN 0.0 ELSE "Y2010" END AS "Y2010", CASE WHEN "Y2011" = 0 THEN 0.0 ELSE "Y2011" END AS "Y2011", CASE WHEN "Y2012" = 0 THEN 0.0 ELSE "Y2012" END AS "Y2012", CASE WHEN "Y2013" = 0 THEN 0.0 ELSE "Y2013" END AS "Y2013", CASE WHEN "Y2014" = 0 THEN 0.0 ELSE "Y2014" END AS "Y2014", CASE WHEN "Y2015" = 0 THEN 0.0 ELSE "Y2015" END AS "Y2015", CASE WHEN "Y2016" = 0 THEN 0.0 ELSE "Y2016" END AS "Y2016", CASE WHEN "Y2017" = 0 THEN 0.0 ELSE "Y2017" END AS "Y2017", CASE WHEN "Y2018" = 0 THEN 0.0 ELSE "Y2018" END AS "Y2018", CASE WHEN "Y2019" = 0 THEN 0.0 ELSE "Y2019" END AS "Y2019", CASE WHEN "Y2020" = 0 THEN 0.0 ELSE "Y2020" END AS "Y2020", CASE WHEN "Y2021" = 0 THEN 0.0 ELSE "Y2021" END AS "Y2021" FROM indicators),
td AS (SELECT DISTINCT "countrycode", "countryname", "indicatorcode", "indicatorname", CASE WHEN "y1960" = 0 THEN 0.0 ELSE "y1960" END AS "y1960", CASE WHEN "y1961" = 0 THEN 0.0 ELSE "y1961" END AS "y1961", CASE WHEN "y1962" = 0 THEN 0.0 ELSE "y1962" END AS "y1962", CASE WHEN "y1963" = 0 THEN 0.0 ELSE "y1963" END AS "y1963", CASE WHEN "y1964" = 0 THEN 0.0 ELSE "y1964" END AS "y1964", CASE WHEN "y1965" = 0 THEN 0.0 ELSE "y1965" END AS "y1965", CASE WHEN "y1966" = 0 THEN 0.0 ELSE "y1966" END AS "y1966", CASE WHEN "y1967" = 0 THEN 0.0 ELSE "y1967" END AS "y1967", CASE WHEN "y1968" = 0 THEN 0.0 ELSE "y1968" END AS "y1968", CASE WHEN "y1969" = 0 THEN 0.0 ELSE "y1969" END AS "y1969", CASE WHEN "y1970" = 0 THEN 0.0 ELSE "y1970" END AS "y1970", CASE WHEN "y1971" = 0 THEN 0.0 ELSE "y1971" END AS "y1971", CASE WHEN "y1972" = 0 THEN 0.0 ELSE "y1972" END AS "y1972", CASE WHEN "y1973" = 0 THEN 0.0 ELSE "y1973" END AS "y1973", CASE WHEN "y1974" = 0 THEN 0.0 ELSE "y1974" END AS "y1974", CASE WHEN "y1975" = 0 THEN 0.0 ELSE "y1975" END AS "y1975", CASE WHEN "y1976" = 0 THEN 0.0 ELSE "y1976" END AS "y1976", CASE WHEN "y1977" = 0 THEN 0.0 ELSE "y1977" END AS "y1977", CASE WHEN "y1978" = 0 THEN 0.0 ELSE "y1978" END AS "y1978", CASE WHEN "y1979" = 0 THEN 0.0 ELSE "y1979" END AS "y1979", CASE WHEN "y1980" = 0 THEN 0.0 ELSE "y1980" END AS "y1980", CASE WHEN "y1981" = 0 THEN 0.0 ELSE "y1981" END AS "y1981", CASE WHEN "y1982" = 0 THEN 0.0 ELSE "y1982" END AS "y1982", CASE WHEN "y1983" = 0 THEN 0.0 ELSE "y1983" END AS "y1983", CASE WHEN "y1984" = 0 THEN 0.0 ELSE "y1984" END AS "y1984", CASE WHEN "y1985" = 0 THEN 0.0 ELSE "y1985" END AS "y1985", CASE WHEN "y1986" = 0 THEN 0.0 ELSE "y1986" END AS "y1986", CASE WHEN "y1987" = 0 THEN 0.0 ELSE "y1987" END AS "y1987", CASE WHEN "y1988" = 0 THEN 0.0 ELSE "y1988" END AS "y1988", CASE WHEN "y1989" = 0 THEN 0.0 ELSE "y1989" END AS "y1989", CASE WHEN "y1990" = 0 THEN 0.0 ELSE "y1990" END AS "y1990", CASE WHEN "y1991" = 0 THEN 0.0 ELSE "y1991" END AS "y1991", CASE WHEN "y1992" = 0 THEN 0.0 ELSE "y1992" END AS "y1992", CASE WHEN "y1993" = 0 THEN 0.0 ELSE "y1993" END AS "y1993", CASE WHEN "y1994" = 0 THEN 0.0 ELSE "y1994" END AS "y1994", CASE WHEN "y1995" = 0 THEN 0.0 ELSE "y1995" END AS "y1995", CASE WHEN "y1996" = 0 THEN 0.0 ELSE "y1996" END AS "y1996", CASE WHEN "y1997" = 0 THEN 0.0 ELSE "y1997" END AS "y1997", CASE WHEN "y1998" = 0 THEN 0.0 ELSE "y1998" END AS "y1998", CASE WHEN "y1999" = 0 THEN 0.0 ELSE "y1999" END AS "y1999", CASE WHEN "y2000" = 0 THEN 0.0 ELSE "y2000" END AS "y2000", CASE WHEN "y2001" = 0 THEN 0.0 ELSE "y2001" END AS "y2001", CASE WHEN "y2002" = 0 THEN 0.0 ELSE "y2002" END AS "y2002", CASE WHEN "y2003" = 0 THEN 0.0 ELSE "y2003" END AS "y2003", CASE WHEN "y2004" = 0 THEN 0.0 ELSE "y2004" END AS "y2004", CASE WHEN "y2005" = 0 THEN 0.0 ELSE "y2005" END AS "y2005", CASE WHEN "y2006" = 0 THEN 0.0 ELSE "y2006" END AS "y2006", CASE WHEN "y2007" = 0 THEN 0.0 ELSE "y2007" END AS "y2007", CASE WHEN "y2008" = 0 THEN 0.0 ELSE "y2008" END AS "y2008", CASE WHEN "y2009" = 0 THEN 0.0 ELSE "y2009" END AS "y2009", CASE WHEN "y2010" = 0 THEN 0.0 ELSE "y2010" END AS "y2010", CASE WHEN "y2011" = 0 THEN 0.0 ELSE "y2011" END AS "y2011", CASE WHEN "y2012" = 0 THEN 0.0 ELSE "y2012" END AS "y2012", CASE WHEN "y2013" = 0 THEN 0.0 ELSE "y2013" END AS "y2013", CASE WHEN "y2014" = 0 THEN 0.0 ELSE "y2014" END AS "y2014", CASE WHEN "y2015" = 0 THEN 0.0 ELSE "y2015" END AS "y2015", CASE WHEN "y2016" = 0 THEN 0.0 ELSE "y2016" END AS "y2016", CASE WHEN "y2017" = 0 THEN 0.0 ELSE "y2017" END AS "y2017", CASE WHEN "y2018" = 0 THEN 0.0 ELSE "y2018" END AS "y2018", CASE WHEN "y2019" = 0 THEN 0.0 ELSE "y2019" END AS "y2019", CASE WHEN "y2020" = 0 THEN 0.0 ELSE "y2020" END AS "y2020", CASE WHEN "y2021" = 0 THEN 0.0 ELSE "y2021" END AS "y2021" FROM indicators_loaded),
sk AS (SELECT count(*) AS n FROM (SELECT DISTINCT CountryCode, IndicatorCode FROM indicators)),
tk AS (SELECT count(*) AS n FROM (SELECT DISTINCT countrycode, indicatorcode FROM indicators_loaded)),
so AS (SELECT count(*) AS n FROM (SELECT * FROM sd EXCEPT SELECT * FROM td)),
too AS (SELECT count(*) AS n FROM (SELECT * FROM td EXCEPT SELECT * FROM sd)),
k AS (
    SELECT 1 AS kpi, 'row_count' AS kpi_name, s1.rows_ AS source_value, t1.rows_ AS target_value, s1.rows_ = t1.rows_ AS passed FROM s1, t1
    UNION ALL SELECT 2, 'column_count', 66, 66, 66 = 66
    UNION ALL SELECT 3, 'columns_with_nulls', s1.null_cols, t1.null_cols, s1.null_cols = 0 AND t1.null_cols = 0 FROM s1, t1
    UNION ALL SELECT 4, 'all_null_rows', s1.null_rows, t1.null_rows, s1.null_rows = 0 AND t1.null_rows = 0 FROM s1, t1
    UNION ALL SELECT 5, 'empty_values', s1.empty, t1.empty, s1.empty = 0 AND t1.empty = 0 FROM s1, t1
    UNION ALL SELECT 6, 'duplicate_rows', s1.rows_ - (SELECT count(*) FROM sd), t1.rows_ - (SELECT count(*) FROM td),
                     s1.rows_ = (SELECT count(*) FROM sd) AND t1.rows_ = (SELECT count(*) FROM td) FROM s1, t1
    UNION ALL SELECT 7, 'duplicate_keys', s1.rows_ - sk.n, t1.rows_ - tk.n, s1.rows_ = sk.n AND t1.rows_ = tk.n FROM s1, t1, sk, tk
    UNION ALL SELECT 8, 'checksum_only_rows', so.n, too.n, so.n = 0 AND too.n = 0 FROM so, too
)
SELECT kpi, kpi_name, source_value, target_value, passed FROM k
