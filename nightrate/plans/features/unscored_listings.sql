SELECT listing_id, column_name, if(category_value IS NULL, 'null_feature', 'unseen_category') AS reason, category_value
FROM (SELECT listing_id, COLUMNS(* EXCLUDE (listing_id))::VARCHAR FROM ${cleanse_listings})
    UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (COLUMNS(* EXCLUDE (listing_id))))
ANTI JOIN ${category_dictionary} USING (column_name, category_value)
WHERE category_value IS NULL
    OR column_name IN ('host_is_superhost', 'host_identity_verified', 'room_type', 'instant_bookable')
