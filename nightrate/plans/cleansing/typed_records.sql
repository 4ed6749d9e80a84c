-- The rows of the relation `records` with their numbers as finite doubles. Other columns pass through.
WITH parsed AS (
    SELECT
        * EXCLUDE (bathrooms_text, shape) REPLACE (
            try_cast(regexp_extract(host_total_listings_count, shape) AS DOUBLE) AS host_total_listings_count,
            try_cast(regexp_extract(longitude, shape) AS DOUBLE) AS longitude,
            try_cast(regexp_extract(accommodates, shape) AS DOUBLE) AS accommodates,
            try_cast(regexp_extract(translate(price, '$,', ''), shape) AS DOUBLE) AS price,
            try_cast(regexp_extract(review_scores_checkin, shape) AS DOUBLE) AS review_scores_checkin,
            bedrooms::DOUBLE AS bedrooms,
            beds::DOUBLE AS beds,
            minimum_nights::DOUBLE AS minimum_nights
        ),
        try_cast(regexp_extract(split_part(bathrooms_text, ' ', 1), shape) AS DOUBLE) AS bathrooms
    FROM (SELECT *, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$' AS shape FROM records)
)
SELECT * REPLACE (
    if(isfinite(host_total_listings_count), host_total_listings_count, NULL) AS host_total_listings_count,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(accommodates), accommodates, NULL) AS accommodates,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(number_of_reviews), number_of_reviews, NULL) AS number_of_reviews,
    if(isfinite(review_scores_rating), review_scores_rating, NULL) AS review_scores_rating,
    if(isfinite(review_scores_accuracy), review_scores_accuracy, NULL) AS review_scores_accuracy,
    if(isfinite(review_scores_cleanliness), review_scores_cleanliness, NULL) AS review_scores_cleanliness,
    if(isfinite(review_scores_checkin), review_scores_checkin, NULL) AS review_scores_checkin,
    if(isfinite(review_scores_communication), review_scores_communication, NULL) AS review_scores_communication,
    if(isfinite(review_scores_location), review_scores_location, NULL) AS review_scores_location,
    if(isfinite(review_scores_value), review_scores_value, NULL) AS review_scores_value,
    if(isfinite(reviews_per_month), reviews_per_month, NULL) AS reviews_per_month,
    if(isfinite(bathrooms), bathrooms, NULL) AS bathrooms
)
FROM parsed
