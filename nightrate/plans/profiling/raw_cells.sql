-- One row per listing and raw column, with the value as text and the column's stored type.
SELECT
    column_name,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS stored_type,
    value
FROM (SELECT COLUMNS(*)::VARCHAR FROM listings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
JOIN pragma_table_info('listings') ON name = column_name
