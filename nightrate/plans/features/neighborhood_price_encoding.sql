WITH placed AS (
    SELECT listing_id, split, neighborhood, if(split = 'train', bucket % 5, -1) AS fold, ln(split_rows.price) AS y
    FROM ${split_rows} AS split_rows JOIN listings USING (listing_id)
),
train AS (SELECT * FROM placed WHERE split = 'train')
SELECT
    own.listing_id,
    own.split,
    own.neighborhood,
    count(other.y) AS support,
    (coalesce(sum(other.y), 0) + 20 * (SELECT avg(y) FROM train WHERE fold <> own.fold)) / (support + 20) AS encoding
FROM placed AS own LEFT JOIN train AS other ON own.neighborhood = other.neighborhood AND own.fold <> other.fold
GROUP BY own.listing_id, own.split, own.neighborhood, own.fold
