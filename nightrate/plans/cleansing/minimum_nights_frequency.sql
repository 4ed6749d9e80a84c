SELECT
    stage,
    minimum_nights,
    count(*) AS listings,
    row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, minimum_nights NULLS FIRST)::INT AS position
FROM (
    SELECT 'before' AS stage, minimum_nights FROM ${typed_listings} WHERE host_is_superhost IN ('t', 'f') AND price > 0
    UNION ALL SELECT 'after', minimum_nights FROM ${valid_listings}
)
GROUP BY stage, minimum_nights
