WITH records AS (SELECT * FROM listings)
SELECT * FROM ${model_records}
