WITH donors AS ${repair_listing_types},
records AS (SELECT * EXCLUDE (outcome) FROM ${merge_listing_scrapes}),
subjects AS ${model_records}
SELECT * EXCLUDE (record_id), record_id FROM ${cleansed_records}
