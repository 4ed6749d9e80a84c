WITH with_median AS (
    SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY column_name) AS median FROM ${imputed_cells}
),
deviations AS (
    SELECT
        *,
        coalesce(value, median) AS filled,
        value - avg(value) OVER (PARTITION BY column_name) AS before,
        filled - avg(filled) OVER (PARTITION BY column_name) AS after
    FROM with_median
)
SELECT
    column_name,
    count(*) - count(value) AS gaps,
    any_value(median) AS fill_value,
    avg(value) AS mean_before,
    avg(filled) AS mean_after,
    stddev_samp(value) AS stddev_before,
    stddev_samp(filled) AS stddev_after,
    if(min(value) < max(value), avg(before ^ 3) / avg(before ^ 2) ^ 1.5, NULL) AS skewness_before,
    if(min(value) < max(value), avg(after ^ 3) / avg(after ^ 2) ^ 1.5, NULL) AS skewness_after
FROM deviations
GROUP BY column_name
