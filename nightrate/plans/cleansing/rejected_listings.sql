SELECT
    listing_id,
    CASE
        WHEN typed.host_is_superhost IS NULL THEN 'host_flag_null'
        WHEN typed.host_is_superhost NOT IN ('t', 'f') THEN 'host_flag_invalid'
        WHEN typed.price IS NULL THEN 'price_missing'
        WHEN typed.price = 0 THEN 'price_zero'
        WHEN typed.price < 0 THEN 'price_negative'
        WHEN typed.minimum_nights IS NULL THEN 'stay_missing'
        WHEN typed.minimum_nights > 365 THEN 'stay_too_long'
    END AS reason,
    listings.host_is_superhost,
    listings.price,
    listings.minimum_nights
FROM ${typed_listings} AS typed JOIN listings USING (listing_id)
WHERE reason IS NOT NULL
