SELECT
    room_type,
    count(*) AS listings,
    avg(price) AS mean_price,
    quantile_disc(price, 0.5) AS median_price,
    row_number() OVER (ORDER BY count(*) DESC, room_type NULLS FIRST)::INT AS position
FROM ${valid_listings}
GROUP BY room_type
