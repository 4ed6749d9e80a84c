SELECT
    column_name,
    stored_type,
    count(value) AS non_null,
    count(*) FILTER (
        regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(value AS DOUBLE))
    ) AS numeric_values,
    stored_type = 'string' AND numeric_values > non_null / 2 AS mistyped
FROM ${raw_cells}
GROUP BY column_name, stored_type
