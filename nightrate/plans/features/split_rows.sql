-- The cleansed listings that have no null, with their bucket and side.
SELECT
    *,
    (('0x' || md5('42:' || listing_id)[:8])::BIGINT % 100)::INT AS bucket,
    if(bucket < 80, 'train', 'test') AS split
FROM (SELECT * FROM ${cleanse_listings} WHERE COLUMNS(*) IS NOT NULL)
