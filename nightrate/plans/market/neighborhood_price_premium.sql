WITH compared AS (
    SELECT neighborhood, price, ln(price) - avg(ln(price)) OVER (PARTITION BY room_type, accommodates) AS excess
    FROM ${valid_listings}
)
SELECT
    neighborhood,
    district,
    count(price) AS listings,
    quantile_disc(price, 0.5) AS median_price,
    exp(avg(excess)) AS premium
FROM neighborhoods LEFT JOIN compared USING (neighborhood)
GROUP BY neighborhood, district
