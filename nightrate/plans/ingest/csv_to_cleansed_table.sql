WITH donors AS (SELECT * EXCLUDE (file_id) FROM ${typed_exports}), subjects AS (SELECT * FROM donors)
SELECT * FROM ${cleansed_records}
