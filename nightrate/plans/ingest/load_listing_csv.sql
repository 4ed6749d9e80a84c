SELECT
    file_id,
    bigints[1] AS listing_id,
    bigints[2] AS host_id,
    ints[3] AS batch_no,
    timestamps[4] AS scraped_at,
    fields[5] AS title,
    fields[6] AS description,
    fields[7] AS neighborhood,
    fields[8] AS host_is_superhost,
    fields[9] AS host_total_listings_count,
    fields[10] AS host_identity_verified,
    doubles[11] AS latitude,
    fields[12] AS longitude,
    fields[13] AS room_type,
    fields[14] AS accommodates,
    fields[15] AS bathrooms_text,
    ints[16] AS bedrooms,
    ints[17] AS beds,
    fields[18] AS price,
    ints[19] AS minimum_nights,
    doubles[20] AS number_of_reviews,
    doubles[21] AS review_scores_rating,
    doubles[22] AS review_scores_accuracy,
    doubles[23] AS review_scores_cleanliness,
    fields[24] AS review_scores_checkin,
    doubles[25] AS review_scores_communication,
    doubles[26] AS review_scores_location,
    doubles[27] AS review_scores_value,
    fields[28] AS instant_bookable,
    doubles[29] AS reviews_per_month,
    fields[30] AS amenities,
    ints[31] AS availability_30,
    ints[32] AS availability_60,
    ints[33] AS availability_90,
    ints[34] AS availability_365
FROM ${csv_readings}
