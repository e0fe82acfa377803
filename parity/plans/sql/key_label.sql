-- Each indicators key as a readable label.
SELECT CountryCode, IndicatorCode,
       'CountryCode=' || coalesce(CountryCode, 'NULL') || ', IndicatorCode=' || coalesce(IndicatorCode, 'NULL') AS key_label
FROM indicators
