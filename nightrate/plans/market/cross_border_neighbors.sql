-- By brute force, as a check on small tables.
WITH places AS (SELECT * FROM ${valid_listings} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT
    a.listing_id,
    a.neighborhood,
    b.listing_id AS neighbor_id,
    b.neighborhood AS neighbor_neighborhood,
    2 * 6371008.8 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_m,
    a.price / b.price AS price_ratio
FROM places AS a JOIN places AS b ON a.room_type = b.room_type AND a.neighborhood <> b.neighborhood
WHERE distance_m <= 274.32
QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY round(distance_m * 1000), b.listing_id) = 1
