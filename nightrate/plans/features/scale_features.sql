WITH cells AS (
    UNPIVOT ${split_rows} ON
        host_total_listings_count, latitude, longitude, accommodates, bedrooms, beds, minimum_nights,
        number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
        review_scores_checkin, review_scores_communication, review_scores_location, review_scores_value,
        reviews_per_month, bathrooms
),
scales AS (
    SELECT name, avg(value) AS mean, if(min(value) < max(value), stddev_samp(value), NULL) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY name
),
scores AS (
    SELECT listing_id, split, name, coalesce((value - mean) / deviation, 0) AS score
    FROM cells LEFT JOIN scales USING (name)
)
PIVOT scores ON name IN (
    'host_total_listings_count', 'latitude', 'longitude', 'accommodates', 'bedrooms', 'beds', 'minimum_nights',
    'number_of_reviews', 'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness',
    'review_scores_checkin', 'review_scores_communication', 'review_scores_location', 'review_scores_value',
    'reviews_per_month', 'bathrooms'
) USING any_value(score)
