SELECT
    host_id,
    count(*) AS listings,
    count(DISTINCT neighborhood) AS neighborhoods,
    max(host_total_listings_count) AS declared_listings,
    quantile_disc(price, 0.5) FILTER (price > 0) AS median_price,
    count(*) FILTER (instant_bookable = 't') / count(*) AS instant_share,
    count(DISTINCT host_is_superhost) FILTER (host_is_superhost IN ('t', 'f')) = 2 AS flag_conflict
FROM ${typed_listings}
WHERE host_id IS NOT NULL
GROUP BY host_id
