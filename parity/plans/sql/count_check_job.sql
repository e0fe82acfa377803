-- Row counts of listings_landed and listings, all rows included.
SELECT (SELECT count(*) FROM listings_landed) AS source_rows,
       (SELECT count(*) FROM listings) AS target_rows,
       (SELECT count(*) FROM listings_landed) = (SELECT count(*) FROM listings) AS passed
