SELECT
    listing_id,
    column_name,
    if(count(value) OVER peers >= 5, quantile_disc(value, 0.5) OVER peers, quantile_disc(value, 0.5) OVER everyone)
        AS filled_value,
    if(count(value) OVER peers >= 5, 'group', 'overall') AS source,
    if(count(value) OVER peers >= 5, count(value) OVER peers, count(value) OVER everyone) AS donors
FROM ${imputed_cells}
WINDOW peers AS (PARTITION BY column_name, room_type, accommodates), everyone AS (PARTITION BY column_name)
QUALIFY value IS NULL
