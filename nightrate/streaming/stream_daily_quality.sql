SELECT
    scraped_at::DATE AS scrape_date,
    count(*) AS records,
    count(*) FILTER (received_at > scraped_at + INTERVAL 24 HOURS) AS late_records,
    count(*) - count(*) FILTER (host_is_superhost IN ('t', 'f')) AS bad_host_flag,
    count(*) - count(*) FILTER (price > 0) AS bad_price,
    count(*) - count(*) FILTER (minimum_nights <= 365) AS bad_stay,
    count(*) FILTER (host_is_superhost IN ('t', 'f') AND price > 0 AND minimum_nights <= 365) AS accepted
FROM ${typed_scrapes}
GROUP BY scrape_date
