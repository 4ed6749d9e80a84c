-- The typed rows of the relation `records`, without the listing columns that modeling does not use.
SELECT * EXCLUDE (
    host_id, batch_no, scraped_at, title, description, neighborhood, amenities,
    availability_30, availability_60, availability_90, availability_365
)
FROM ${typed_records}
