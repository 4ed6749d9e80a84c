SELECT
    *,
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN listing_id IN (SELECT listing_id FROM listings) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM listing_scrapes)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, record_id DESC NULLS LAST) = 1
