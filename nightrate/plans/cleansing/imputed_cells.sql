-- One row per listing with a valid host flag and column that cleansing fills.
SELECT listing_id, room_type, accommodates, column_name, value
FROM ${repair_listing_types} UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS('^(bedrooms|bathrooms|beds|review_scores_.*|reviews_per_month)$'))
)
WHERE host_is_superhost IN ('t', 'f')
