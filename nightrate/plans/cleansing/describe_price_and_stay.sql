WITH hosts AS (SELECT price, minimum_nights AS stay FROM ${typed_listings} WHERE host_is_superhost IN ('t', 'f'))
SELECT
    'price' AS column_name,
    count(price) AS n,
    avg(price) AS mean,
    stddev_samp(price) AS stddev,
    min(price) AS min_value,
    max(price) AS max_value
FROM hosts
UNION ALL
SELECT 'minimum_nights', count(stay), avg(stay), stddev_samp(stay), min(stay), max(stay) FROM hosts WHERE price > 0
