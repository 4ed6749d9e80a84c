-- The typed rows of `subjects` that pass the rules, flagged and filled with the medians of `donors`.
WITH medians AS (
    SELECT quantile_disc(COLUMNS(*), 0.5) FROM donors WHERE host_is_superhost IN ('t', 'f')
)
SELECT
    * REPLACE (
        coalesce(bedrooms, (SELECT bedrooms FROM medians)) AS bedrooms,
        coalesce(bathrooms, (SELECT bathrooms FROM medians)) AS bathrooms,
        coalesce(beds, (SELECT beds FROM medians)) AS beds,
        coalesce(review_scores_rating, (SELECT review_scores_rating FROM medians)) AS review_scores_rating,
        coalesce(review_scores_accuracy, (SELECT review_scores_accuracy FROM medians)) AS review_scores_accuracy,
        coalesce(review_scores_cleanliness, (SELECT review_scores_cleanliness FROM medians))
            AS review_scores_cleanliness,
        coalesce(review_scores_checkin, (SELECT review_scores_checkin FROM medians)) AS review_scores_checkin,
        coalesce(review_scores_communication, (SELECT review_scores_communication FROM medians))
            AS review_scores_communication,
        coalesce(review_scores_value, (SELECT review_scores_value FROM medians)) AS review_scores_value,
        coalesce(review_scores_location, (SELECT review_scores_location FROM medians)) AS review_scores_location,
        coalesce(reviews_per_month, (SELECT reviews_per_month FROM medians)) AS reviews_per_month
    ),
    (subjects.bedrooms IS NULL)::DOUBLE AS bedrooms_na,
    (subjects.bathrooms IS NULL)::DOUBLE AS bathrooms_na,
    (subjects.beds IS NULL)::DOUBLE AS beds_na,
    (subjects.review_scores_rating IS NULL)::DOUBLE AS review_scores_rating_na,
    (subjects.review_scores_accuracy IS NULL)::DOUBLE AS review_scores_accuracy_na,
    (subjects.review_scores_cleanliness IS NULL)::DOUBLE AS review_scores_cleanliness_na,
    (subjects.review_scores_checkin IS NULL)::DOUBLE AS review_scores_checkin_na,
    (subjects.review_scores_communication IS NULL)::DOUBLE AS review_scores_communication_na,
    (subjects.review_scores_value IS NULL)::DOUBLE AS review_scores_value_na,
    (subjects.review_scores_location IS NULL)::DOUBLE AS review_scores_location_na,
    (subjects.reviews_per_month IS NULL)::DOUBLE AS reviews_per_month_na
FROM subjects
WHERE host_is_superhost IN ('t', 'f') AND price > 0 AND minimum_nights <= 365
