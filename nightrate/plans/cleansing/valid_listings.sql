SELECT * FROM ${typed_listings}
WHERE host_is_superhost IN ('t', 'f') AND price > 0 AND minimum_nights <= 365
