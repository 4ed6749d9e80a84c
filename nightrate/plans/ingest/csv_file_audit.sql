SELECT
    file_id,
    count(fields) AS records,
    count(*) FILTER (len(fields) < 34) AS short_records,
    count(*) FILTER (len(fields) > 34) AS long_records,
    count(*) FILTER (multiline) AS multiline_records,
    nullif(first_id, file_id) AS copy_of
FROM (SELECT file_id, min(file_id) OVER (PARTITION BY csv_text) AS first_id FROM listing_files)
LEFT JOIN ${csv_records} USING (file_id)
GROUP BY file_id, first_id
