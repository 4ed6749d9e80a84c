WITH spans AS (
    SELECT
        *,
        availability_30::BIGINT AS a,
        availability_60::BIGINT - availability_30 AS b,
        availability_90::BIGINT - availability_60 AS c,
        availability_365::BIGINT - availability_90 AS d,
        coalesce(a BETWEEN 0 AND 30 AND b BETWEEN 0 AND 30 AND c BETWEEN 0 AND 30 AND d BETWEEN 0 AND 275, false)
            AS consistent
    FROM listings
)
SELECT
    listing_id,
    consistent,
    if(consistent, (30 - a) / 30, NULL) AS booked_1_30,
    if(consistent, (30 - b) / 30, NULL) AS booked_31_60,
    if(consistent, (30 - c) / 30, NULL) AS booked_61_90,
    if(consistent, (275 - d) / 275, NULL) AS booked_91_365,
    CASE WHEN consistent AND neighborhood IS NOT NULL
        THEN cume_dist() OVER (PARTITION BY consistent, neighborhood ORDER BY availability_90 DESC)
    END AS popularity
FROM spans
