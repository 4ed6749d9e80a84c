-- The distinct amenity names of every listing whose amenities are a JSON array of strings.
WITH parsed AS (
    SELECT listing_id, try_cast(amenities AS JSON) AS document
    FROM listings
    WHERE NOT regexp_matches(amenities, ',\s*\]\s*$')
)
SELECT listing_id, list_distinct([nullif(lower(trim(name, ' ')), '') FOR name IN (document ->> '$[*]')]) AS names
FROM parsed
WHERE json_type(document) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(document, '$[*]'))
