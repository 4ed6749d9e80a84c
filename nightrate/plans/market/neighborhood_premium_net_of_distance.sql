WITH points AS (
    SELECT neighborhood, distance_m / 1000 AS km, ln(price) AS y
    FROM ${valid_listings} JOIN ${nearest_landmark} USING (listing_id)
    WHERE neighborhood IS NOT NULL AND distance_m IS NOT NULL
),
centered AS (
    SELECT *, if(min(km) OVER area < max(km) OVER area, km - avg(km) OVER area, 0) AS dx, y - avg(y) OVER area AS dy
    FROM points
    WINDOW area AS (PARTITION BY neighborhood)
),
fitted AS (
    SELECT *, (SELECT coalesce(sum(dx * dy) / nullif(sum(dx * dx), 0), 0) FROM centered) AS slope FROM points
)
SELECT
    neighborhood,
    count(*) AS listings,
    avg(km) AS mean_distance_km,
    slope,
    exp(avg(y) - (SELECT avg(y) FROM fitted)) AS raw_premium,
    exp(avg(y - slope * km) - (SELECT avg(y - slope * km) FROM fitted)) AS net_premium
FROM fitted
GROUP BY neighborhood, slope
