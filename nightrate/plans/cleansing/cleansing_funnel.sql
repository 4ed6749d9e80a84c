WITH loaded AS ${typed_listings},
hosts AS (SELECT * FROM loaded WHERE host_is_superhost IN ('t', 'f')),
prices AS (SELECT * FROM hosts WHERE price > 0),
stays AS (SELECT * FROM prices WHERE minimum_nights <= 365),
steps (step_no, step, rows_left, zero_prices) AS (
    SELECT 1, 'loaded', count(*), count(*) FILTER (price = 0) FROM loaded
    UNION ALL SELECT 2, 'valid_host', count(*), count(*) FILTER (price = 0) FROM hosts
    UNION ALL SELECT 3, 'positive_price', count(*), count(*) FILTER (price = 0) FROM prices
    UNION ALL SELECT 4, 'stay_within_year', count(*), count(*) FILTER (price = 0) FROM stays
)
SELECT
    step_no,
    step,
    rows_left,
    coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_dropped,
    zero_prices
FROM steps
