SELECT
    listing_id,
    column_name,
    raw_value,
    if(raw_value IS NULL, 'null', 'invalid') AS problem,
    coalesce(host_is_superhost IN ('t', 'f'), false) AS survives_host_check
FROM (
    SELECT *, 'host_is_superhost' AS column_name, host_is_superhost AS raw_value FROM listings
    UNION ALL SELECT *, 'host_identity_verified', host_identity_verified FROM listings
)
WHERE raw_value IS NULL OR raw_value NOT IN ('t', 'f')
