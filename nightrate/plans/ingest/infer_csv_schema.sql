WITH layout AS (SELECT cid::INT + 1 AS position, name AS column_name FROM pragma_table_info('listings')),
cells AS (
    SELECT
        generate_subscripts(fields, 1) AS position,
        len(fields) = 34 AS whole,
        unnest(fields) AS field,
        unnest(ints) AS as_int,
        unnest(bigints) AS as_bigint,
        unnest(doubles) AS as_double,
        unnest(timestamps) AS as_timestamp
    FROM ${csv_readings}
),
verdicts AS (
    SELECT
        position,
        scope,
        count(field) AS filled,
        CASE count(field)
            WHEN 0 THEN 'string'
            WHEN count(as_int) THEN 'int'
            WHEN count(as_bigint) THEN 'bigint'
            WHEN count(as_double) THEN 'double'
            WHEN count(as_timestamp) THEN 'timestamp'
            ELSE 'string'
        END AS verdict
    FROM (SELECT *, 'all' AS scope FROM cells UNION ALL SELECT *, 'whole' FROM cells WHERE whole)
    GROUP BY position, scope
)
SELECT
    position,
    column_name,
    coalesce(max(filled), 0) AS filled,
    coalesce(any_value(verdict) FILTER (scope = 'all'), 'string') AS inferred_type,
    coalesce(any_value(verdict) FILTER (scope = 'whole'), 'string') AS whole_record_type
FROM layout LEFT JOIN verdicts USING (position)
GROUP BY position, column_name
