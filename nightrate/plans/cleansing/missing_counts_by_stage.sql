WITH cells AS (
    SELECT *
    FROM (
        SELECT host_is_superhost IN ('t', 'f') AS checked, COLUMNS(* EXCLUDE (listing_id))::VARCHAR
        FROM ${repair_listing_types}
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (checked))))
),
counts AS (
    SELECT
        column_name,
        count(*) AS all_rows,
        count(*) FILTER (coalesce(value, '') = '') AS all_gaps,
        count(*) FILTER (checked) AS checked_rows,
        count(*) FILTER (checked AND coalesce(value, '') = '') AS checked_gaps,
        column_name IN (SELECT column_name FROM ${imputed_cells} WHERE value IS NOT NULL) AS filled
    FROM cells
    GROUP BY column_name
)
SELECT 'typed' AS stage, column_name, all_rows AS total_rows, all_gaps AS missing FROM counts
UNION ALL SELECT 'host_checked', column_name, checked_rows, checked_gaps FROM counts
UNION ALL SELECT 'imputed', column_name, checked_rows, if(filled, 0, checked_gaps) FROM counts
