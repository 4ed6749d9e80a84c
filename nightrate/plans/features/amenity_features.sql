WITH named AS (SELECT listing_id, split, names FROM ${split_rows} LEFT JOIN ${amenity_names} USING (listing_id)),
mentions AS (SELECT listing_id, split = 'train' AS trains, unnest(names) AS amenity FROM named),
vocabulary AS (
    SELECT amenity, row_number() OVER (ORDER BY count(*) DESC, amenity)::INT - 1 AS number
    FROM mentions
    WHERE trains
    GROUP BY amenity
    HAVING 100 * count(*) >= (SELECT count(*) FROM named WHERE split = 'train')
)
SELECT
    listing_id,
    split,
    names IS NOT NULL AS readable,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS amenity_indices,
    (count(amenity) - count(number))::INT AS other_amenities
FROM named LEFT JOIN mentions USING (listing_id) LEFT JOIN vocabulary USING (amenity)
GROUP BY listing_id, split, readable
