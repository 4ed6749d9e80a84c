WITH train AS (SELECT * FROM ${numeric_cells} JOIN ${train_test_split} USING (listing_id) WHERE split = 'train')
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    nullif(corr(a.value, b.value), 'NaN') AS correlation,
    coalesce(abs(correlation) >= 0.9, false) AS redundant
FROM train AS a JOIN train AS b ON a.listing_id = b.listing_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
