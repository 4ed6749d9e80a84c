SELECT
    listing_id,
    record_id,
    scraped_at,
    price,
    lead(price) OVER newest_first AS previous_price,
    min(price) OVER (PARTITION BY listing_id) AS lowest_price,
    max(price) OVER (PARTITION BY listing_id) AS highest_price
FROM ${typed_scrapes}
WHERE price > 0
WINDOW newest_first AS (PARTITION BY listing_id ORDER BY scraped_at DESC, record_id DESC)
QUALIFY row_number() OVER newest_first = 1
