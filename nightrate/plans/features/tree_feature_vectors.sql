SELECT listing_id, split, ln(price) AS label, indices::DOUBLE[] || numbers AS features FROM ${indexed_rows}
