WITH pools AS (
    SELECT listing_id, word, count(*) AS uses
    FROM (
        SELECT listing_id, unnest(regexp_extract_all(replace(lower(review_text), '<br/>', ' '), '\p{L}+')) AS word
        FROM (SELECT DISTINCT * FROM reviews)
    )
    GROUP BY listing_id, word
),
scored AS (
    SELECT *, uses * ln((SELECT count(DISTINCT listing_id) FROM pools) / count(*) OVER (PARTITION BY word)) AS score
    FROM pools
)
SELECT
    listing_id,
    row_number() OVER (PARTITION BY listing_id ORDER BY round(score, 9) DESC, word)::INT AS position,
    word,
    uses,
    score
FROM scored
QUALIFY position <= 5
