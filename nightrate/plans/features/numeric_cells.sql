-- One row per cleansed listing and numeric feature.
SELECT listing_id, price, feature, value
FROM ${cleanse_listings} UNPIVOT INCLUDE NULLS (
    value FOR feature IN (
        COLUMNS(* EXCLUDE (listing_id, price, host_is_superhost, host_identity_verified, room_type, instant_bookable))
    )
)
