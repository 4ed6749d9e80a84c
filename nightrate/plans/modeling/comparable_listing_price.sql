-- By brute force, as a check on small tables.
WITH located AS (SELECT * FROM ${split_rows} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
nearest AS (
    SELECT
        a.listing_id,
        b.price AS their_price,
        2 * 6371008.8 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        ))) AS meters,
        row_number() OVER (PARTITION BY a.listing_id ORDER BY round(meters * 1000), b.listing_id) AS position
    FROM located AS a JOIN located AS b USING (room_type, accommodates)
    WHERE a.split = 'test' AND b.split = 'train'
    QUALIFY position <= 10
)
SELECT
    listing_id,
    price,
    count(position)::INT AS comparables,
    quantile_disc(their_price, 0.5) AS prediction,
    arg_max(meters, position) AS farthest_m
FROM located LEFT JOIN nearest USING (listing_id)
WHERE split = 'test'
GROUP BY listing_id, price
