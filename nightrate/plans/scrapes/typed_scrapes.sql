WITH records AS (SELECT DISTINCT * FROM listing_scrapes)
SELECT * FROM ${typed_records}
