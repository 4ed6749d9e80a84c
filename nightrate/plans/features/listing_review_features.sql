SELECT
    listings.listing_id,
    count(review_id) AS reviews,
    count(DISTINCT reviewer_id) AS reviewers,
    count(*) FILTER (posted_at > scraped_at - INTERVAL 365 DAYS) AS recent_reviews,
    max(posted_at) AS last_posted_at,
    avg(stars) AS mean_stars,
    avg(length(review_text)) AS mean_length
FROM listings
LEFT JOIN (SELECT DISTINCT * FROM reviews) AS known
    ON known.listing_id = listings.listing_id AND posted_at <= scraped_at
GROUP BY listings.listing_id
