-- The split rows whose category values are all known, with their indices, dictionary sizes and numbers.
WITH entries AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS size FROM ${category_dictionary})
SELECT
    listing_id,
    split,
    price,
    [superhost.category_index, verified.category_index, room.category_index, instant.category_index] AS indices,
    [superhost.size, verified.size, room.size, instant.size] AS sizes,
    [
        host_total_listings_count, latitude, longitude, accommodates, bedrooms, beds, minimum_nights,
        number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
        review_scores_checkin, review_scores_communication, review_scores_location, review_scores_value,
        reviews_per_month, bathrooms, bedrooms_na, bathrooms_na, beds_na, review_scores_rating_na,
        review_scores_accuracy_na, review_scores_cleanliness_na, review_scores_checkin_na,
        review_scores_communication_na, review_scores_value_na, review_scores_location_na, reviews_per_month_na
    ] AS numbers
FROM ${split_rows}
JOIN entries AS superhost
    ON (superhost.column_name, superhost.category_value) = ('host_is_superhost', host_is_superhost)
JOIN entries AS verified
    ON (verified.column_name, verified.category_value) = ('host_identity_verified', host_identity_verified)
JOIN entries AS room ON (room.column_name, room.category_value) = ('room_type', room_type)
JOIN entries AS instant ON (instant.column_name, instant.category_value) = ('instant_bookable', instant_bookable)
