-- By brute force, as a check on small tables.
WITH distances AS (
    SELECT
        listing_id,
        landmark_id,
        2 * 6371008.8 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        ))) AS meters
    FROM ${typed_listings} AS a LEFT JOIN landmarks AS b ON abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
),
measured AS (
    SELECT
        listing_id,
        arg_min(landmark_id, (round(meters * 1000), landmark_id)) AS landmark_id,
        arg_min(meters, (round(meters * 1000), landmark_id)) FILTER (landmark_id IS NOT NULL) AS distance_m,
        count(*) FILTER (meters <= 1000) AS landmarks_within_1km
    FROM distances
    GROUP BY listing_id
)
SELECT listing_id, landmark_id, distance_m, landmarks_within_1km FROM listings LEFT JOIN measured USING (listing_id)
