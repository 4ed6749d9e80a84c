SELECT
    column_name,
    count(*) AS total_rows,
    count(*) FILTER (coalesce(value, '') = '' OR (stored_type = 'double' AND value LIKE '%nan')) AS missing
FROM ${raw_cells}
GROUP BY column_name
