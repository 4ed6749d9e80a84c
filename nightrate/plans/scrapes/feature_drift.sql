-- A null batch_no marks the baseline.
WITH cells AS (
    SELECT batch_no, column_name, value
    FROM (SELECT * FROM ${repair_listing_types} UNION ALL BY NAME SELECT * FROM ${typed_scrapes})
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS('host_total|itude|accommodates|rooms$|beds|price|nights|review'))
    )
),
cuts AS (
    SELECT column_name, list_distinct([sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)]) AS points
    FROM (
        SELECT column_name, list(value ORDER BY value) FILTER (batch_no IS NULL AND value IS NOT NULL) AS sorted
        FROM cells
        GROUP BY column_name
    )
),
counts AS (
    SELECT
        batch_no,
        column_name,
        if(value IS NULL, -1, len([point FOR point IN points IF point < value])) AS bin,
        count(*) AS n
    FROM cells JOIN cuts USING (column_name)
    GROUP BY ALL
),
all_bins AS (
    SELECT batch_no, column_name, total, len(points) + 2 AS bins, unnest(range(-1, len(points) + 1)) AS bin
    FROM (SELECT batch_no, column_name, count(*) AS total FROM cells GROUP BY ALL) JOIN cuts USING (column_name)
),
shares AS (
    SELECT a.*, (coalesce(n, 0) + 0.5) / (total + 0.5 * bins) AS share
    FROM all_bins AS a
    LEFT JOIN counts AS c
        ON a.batch_no IS NOT DISTINCT FROM c.batch_no AND a.column_name = c.column_name AND a.bin = c.bin
)
SELECT a.batch_no, column_name, a.total AS records, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares AS a JOIN shares AS b USING (column_name, bin)
WHERE a.batch_no IS NOT NULL AND b.batch_no IS NULL
GROUP BY ALL
