WITH ranked AS (
    SELECT
        *,
        rank() OVER (present ORDER BY value) + count(*) OVER (present ORDER BY value) AS value_rank,
        rank() OVER (present ORDER BY price) + count(*) OVER (present ORDER BY price) AS price_rank
    FROM ${numeric_cells}
    WINDOW present AS (PARTITION BY feature, value IS NULL)
)
SELECT
    feature,
    count(value) AS n,
    nullif(corr(value, price), 'NaN') AS pearson_price,
    nullif(corr(value, ln(price)), 'NaN') AS pearson_log_price,
    nullif(corr(value_rank, price_rank) FILTER (value IS NOT NULL), 'NaN') AS spearman
FROM ranked
GROUP BY feature
