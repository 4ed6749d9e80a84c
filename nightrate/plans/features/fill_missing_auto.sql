WITH priced AS (SELECT * FROM ${typed_listings} WHERE price IS NOT NULL),
modes AS (
    SELECT name, value
    FROM (UNPIVOT priced ON host_is_superhost, host_identity_verified, room_type, instant_bookable, neighborhood)
    WHERE value <> ''
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT
    listing_id,
    coalesce(nullif(host_is_superhost, ''), (SELECT value FROM modes WHERE name = 'host_is_superhost'))
        AS host_is_superhost,
    coalesce(host_total_listings_count, quantile_disc(host_total_listings_count, 0.5) OVER ())
        AS host_total_listings_count,
    coalesce(nullif(host_identity_verified, ''), (SELECT value FROM modes WHERE name = 'host_identity_verified'))
        AS host_identity_verified,
    coalesce(latitude, quantile_disc(latitude, 0.5) OVER ()) AS latitude,
    coalesce(longitude, quantile_disc(longitude, 0.5) OVER ()) AS longitude,
    coalesce(nullif(room_type, ''), (SELECT value FROM modes WHERE name = 'room_type')) AS room_type,
    coalesce(accommodates, quantile_disc(accommodates, 0.5) OVER ()) AS accommodates,
    coalesce(bedrooms, quantile_disc(bedrooms, 0.5) OVER ()) AS bedrooms,
    coalesce(beds, quantile_disc(beds, 0.5) OVER ()) AS beds,
    price,
    coalesce(minimum_nights, quantile_disc(minimum_nights, 0.5) OVER ()) AS minimum_nights,
    coalesce(number_of_reviews, quantile_disc(number_of_reviews, 0.5) OVER ()) AS number_of_reviews,
    coalesce(review_scores_rating, quantile_disc(review_scores_rating, 0.5) OVER ()) AS review_scores_rating,
    coalesce(review_scores_accuracy, quantile_disc(review_scores_accuracy, 0.5) OVER ()) AS review_scores_accuracy,
    coalesce(review_scores_cleanliness, quantile_disc(review_scores_cleanliness, 0.5) OVER ())
        AS review_scores_cleanliness,
    coalesce(review_scores_checkin, quantile_disc(review_scores_checkin, 0.5) OVER ()) AS review_scores_checkin,
    coalesce(review_scores_communication, quantile_disc(review_scores_communication, 0.5) OVER ())
        AS review_scores_communication,
    coalesce(review_scores_location, quantile_disc(review_scores_location, 0.5) OVER ()) AS review_scores_location,
    coalesce(review_scores_value, quantile_disc(review_scores_value, 0.5) OVER ()) AS review_scores_value,
    coalesce(nullif(instant_bookable, ''), (SELECT value FROM modes WHERE name = 'instant_bookable'))
        AS instant_bookable,
    coalesce(reviews_per_month, quantile_disc(reviews_per_month, 0.5) OVER ()) AS reviews_per_month,
    coalesce(bathrooms, quantile_disc(bathrooms, 0.5) OVER ()) AS bathrooms,
    coalesce(nullif(neighborhood, ''), (SELECT value FROM modes WHERE name = 'neighborhood')) AS neighborhood,
    coalesce(batch_no, quantile_disc(batch_no, 0.5) OVER ())::DOUBLE AS batch_no,
    coalesce(availability_30, quantile_disc(availability_30, 0.5) OVER ())::DOUBLE AS availability_30,
    coalesce(availability_60, quantile_disc(availability_60, 0.5) OVER ())::DOUBLE AS availability_60,
    coalesce(availability_90, quantile_disc(availability_90, 0.5) OVER ())::DOUBLE AS availability_90,
    coalesce(availability_365, quantile_disc(availability_365, 0.5) OVER ())::DOUBLE AS availability_365
FROM priced
