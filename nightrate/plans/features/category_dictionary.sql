SELECT
    name AS column_name,
    value AS category_value,
    count(*) AS listings,
    row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value)::INT - 1 AS category_index
FROM (UNPIVOT ${split_rows} ON host_is_superhost, host_identity_verified, room_type, instant_bookable)
WHERE split = 'train'
GROUP BY name, value
