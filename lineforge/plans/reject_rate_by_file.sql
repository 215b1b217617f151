WITH visible AS (
    SELECT DISTINCT file_id, dataset, path, landed_at
    FROM landed_files
    WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
),
current_landing AS (
    SELECT file_id, dataset, path
    FROM (
        SELECT file_id, dataset, path,
               row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM visible
    )
    WHERE rn = 1 AND dataset IN ('scores', 'pairs')
),
score_rows AS (
    SELECT DISTINCT file_id, "offset", line FROM score_lines
    WHERE file_id IN (SELECT file_id FROM current_landing WHERE dataset = 'scores')
),
pair_rows AS (
    SELECT DISTINCT file_id, "offset", line FROM pair_lines
    WHERE file_id IN (SELECT file_id FROM current_landing WHERE dataset = 'pairs')
),
checked AS (
    SELECT file_id,
           NOT coalesce(
               strpos(line, ' ') > 0
               AND regexp_full_match(split_part(line, ' ', 2), '[+-]?[0-9]+')
               AND TRY_CAST(split_part(line, ' ', 2) AS BIGINT) IS NOT NULL,
               false) AS bad
    FROM score_rows
    UNION ALL
    SELECT file_id,
           NOT coalesce(
               strpos(line, ' ') > 0
               AND regexp_full_match(split_part(line, ' ', 1), '[+-]?[0-9]+')
               AND TRY_CAST(split_part(line, ' ', 1) AS INTEGER) IS NOT NULL
               AND regexp_full_match(split_part(line, ' ', 2), '[+-]?[0-9]+')
               AND TRY_CAST(split_part(line, ' ', 2) AS INTEGER) IS NOT NULL,
               false) AS bad
    FROM pair_rows
),
sizes AS (
    SELECT file_id, count(*) AS lines, sum(CAST(bad AS BIGINT)) AS rejected FROM checked GROUP BY file_id
)
SELECT c.dataset, c.path, c.file_id,
       CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, CAST(coalesce(s.rejected, 0) AS BIGINT) AS rejected
FROM current_landing AS c LEFT JOIN sizes AS s USING (file_id)
