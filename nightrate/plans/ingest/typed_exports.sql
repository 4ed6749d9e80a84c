WITH records AS ${load_listing_csv}
SELECT * FROM ${model_records}
