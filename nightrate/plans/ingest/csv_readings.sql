-- The records with every field read as each of the types, or null where it is not of that type.
SELECT
    *,
    [try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS BIGINT) FOR field IN fields] AS bigints,
    [try_cast(number AS INT) FOR number IN bigints] AS ints,
    [
        if(isfinite(number), number, NULL)
        FOR number IN [
            try_cast(regexp_extract(field, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)
            FOR field IN fields
        ]
    ] AS doubles,
    [
        try_strptime(regexp_extract(field, '^ *(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *$', 1), '%Y-%m-%d %H:%M:%S')
        FOR field IN fields
    ] AS timestamps
FROM ${csv_records}
