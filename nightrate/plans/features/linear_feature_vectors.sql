SELECT
    listing_id,
    split,
    price,
    flatten([[(slot = indices[block])::DOUBLE FOR slot IN range(sizes[block] - 1)] FOR block IN [1, 2, 3, 4]])
        || numbers AS features
FROM ${indexed_rows}
