WITH ratings AS (SELECT listing_id, review_scores_rating AS rating FROM ${valid_listings}),
market AS (SELECT list(rating ORDER BY rating) AS sorted, count(*) AS n FROM ratings WHERE rating IS NOT NULL)
SELECT
    *,
    CASE
        WHEN rating IS NULL THEN 'unrated'
        WHEN rating <= (SELECT sorted[ceil(n / 3)::BIGINT] FROM market) THEN 'low'
        WHEN rating <= (SELECT sorted[ceil(2 * n / 3)::BIGINT] FROM market) THEN 'moderate'
        ELSE 'high'
    END AS tier
FROM ratings
