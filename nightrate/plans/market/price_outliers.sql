SELECT *, if(price > q3, 'high', 'low') AS side
FROM (
    SELECT
        listing_id,
        room_type,
        accommodates,
        price,
        quantile_disc(price, 0.25) OVER peers AS q1,
        quantile_disc(price, 0.75) OVER peers AS q3
    FROM ${valid_listings}
    WINDOW peers AS (PARTITION BY room_type, accommodates)
)
WHERE price > q3 + 3 * (q3 - q1) OR price < q1 - 3 * (q3 - q1)
