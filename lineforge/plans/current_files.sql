WITH landings AS (
    SELECT DISTINCT file_id, dataset, path, landed_at, modified_at, codec
    FROM landed_files
    WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY path) AS versions
    FROM landings
)
SELECT dataset, path, file_id, landed_at, modified_at, codec, CAST(versions AS BIGINT) AS versions
FROM ranked
WHERE rn = 1
