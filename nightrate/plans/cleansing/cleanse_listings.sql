WITH donors AS ${repair_listing_types}, subjects AS (SELECT * FROM donors)
SELECT * FROM ${cleansed_records}
