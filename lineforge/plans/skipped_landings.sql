WITH landings AS (
    SELECT DISTINCT file_id, dataset, path, landed_at FROM landed_files
),
flagged AS (
    SELECT *,
           left(regexp_extract(path, '[^/]*$'), 1) IN ('_', '.') AS hidden,
           row_number() OVER (
               PARTITION BY path, left(regexp_extract(path, '[^/]*$'), 1) IN ('_', '.')
               ORDER BY landed_at DESC, file_id DESC
           ) AS rn
    FROM landings
)
SELECT dataset, path, file_id, landed_at, CASE WHEN hidden THEN 'hidden' ELSE 'superseded' END AS why
FROM flagged
WHERE hidden OR rn > 1
