-- One row per record of the uploads, with the list of its fields. An empty field is null.
WITH lines AS (
    SELECT file_id, unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line FROM listing_files
)
SELECT
    file_id,
    contains(line, chr(10)) AS multiline,
    [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
FROM lines
