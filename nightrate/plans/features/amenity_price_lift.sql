WITH used AS (SELECT price, names FROM ${valid_listings} JOIN ${amenity_names} USING (listing_id)),
having_it AS (
    SELECT amenity, count(*) AS listings, avg(price) AS mean_price_with
    FROM (SELECT unnest(names) AS amenity, price FROM used)
    GROUP BY amenity
)
SELECT *, mean_price_with / mean_price_without AS lift
FROM (
    SELECT *, (SELECT avg(price) FROM used WHERE NOT list_contains(names, amenity)) AS mean_price_without
    FROM having_it
)
