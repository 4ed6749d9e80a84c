SELECT listing_id, bucket, split FROM ${split_rows}
