SELECT
    feature,
    CASE WHEN feature
        IN ('host_is_superhost', 'host_identity_verified', 'room_type', 'instant_bookable', 'neighborhood')
        THEN 'text' ELSE 'number'
    END AS kind,
    if(kind = 'number', var_samp(try_cast(value AS DOUBLE)), NULL) AS variance,
    count(DISTINCT value) > 1 AS kept
FROM (SELECT COLUMNS(* EXCLUDE (listing_id, price))::VARCHAR FROM ${fill_missing_auto})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
